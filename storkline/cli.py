"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit.

The exit status is 1 for missing, rejected or corrupt input, and 2 for invalid arguments. `watch` and
`quarantine` isolate invalid input and exit with 0.
"""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storkline.contract import OK
from storkline.errors import ContractViolation, IntegrityError, MissingInput
from storkline.functions.dates import resolve_ingest_date
from storkline.gold.births import get_current_births
from storkline.gold.counts import raw_to_gold
from storkline.gold.tables import publish_statistics
from storkline.jobs.ingest import ingest_file, publish_landed
from storkline.jobs.landing import land_file
from storkline.jobs.silver_files import publish_workbooks
from storkline.jobs.silver_rows import (
    backfill,
    publish_extract,
    publish_with_quarantine,
)
from storkline.plans import all_queries
from storkline.quality.zones import folder_states, folders_to_rerun, verify_raw_zone
from storkline.register import SHEET_NAME, SOURCE_NAME
from storkline.session import get_session
from storkline.sources.listing import list_zones
from storkline.sources.tables import read_csv_rows, read_table
from storkline.storage.dated_folders import sync_dated_folders
from storkline.storage.filesystem import Location
from storkline.storage.scratch import stage
from storkline.storage.table import Table
from storkline.streaming.running import drain
from storkline.streaming.silver import watch_folder
from storkline.warehouse.export import export_rows, files_to_load
from storkline.warehouse.load import load_catalog_table
from storkline.warehouse.star import publish_star

_SHOW_MAX_ROWS = 50
_SHOW_TRUNCATE_WIDTH = 250

_ARGUMENTS = {
    "source": {"help": "the source file or folder"},
    "table": {"help": "the folder of a committed table"},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--raw": {"required": True, "help": "the raw zone or raw table"},
    "--silver": {"required": True, "help": "the silver table"},
    "--plain": {
        "help": "also keep silver's current rows in this folder, as plain Parquet for any reader"
    },
    "--gold": {"required": True, "help": "the folder for the gold output"},
    "--quarantine": {"required": True, "help": "the table for rows that break a rule"},
    "--stage": {"required": True, "help": "the folder for the exported files"},
    "--into": {
        "required": True,
        "help": "the name of a table in the session's catalog",
    },
    "--checkpoint": {"required": True, "help": "the stream's checkpoint folder"},
    "--data": {"required": True, "help": "the folder of the register's Parquet tables"},
    "--out": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
    "--date": {
        "type": resolve_ingest_date,
        "help": "the ingest date, yyyy-MM-dd; blank means today",
    },
    "--dataset": {
        "type": int,
        "default": 0,
        "help": "the sender's number, where several share a zone",
    },
    "--source-name": {
        "default": SOURCE_NAME,
        "help": "the landed file to publish (default: %(default)s)",
    },
    "--sheet": {
        "default": SHEET_NAME,
        "help": "the sheet to read (default: %(default)s)",
    },
    "--force": {"action": "store_true", "help": "land again what is committed already"},
    "--multi-line": {
        "action": "store_true",
        "help": "quoted cells hold line breaks, so files cannot be split",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes', instead of stopping when caught up"
    },
}


def _get_ingest_dates(given: Namespace) -> list[date] | None:
    return [given.date] if given.date else None


def _show(df: DataFrame) -> None:
    df.show(_SHOW_MAX_ROWS, truncate=_SHOW_TRUNCATE_WIDTH)


def _print_profile(profile: Row) -> None:
    print(
        f"published {profile.row_count} rows in {profile.column_count} columns: {', '.join(profile.column_names)}"
    )


def _report_validation_results(results: DataFrame, key_column: str) -> None:
    rejected = (
        results.filter(F.col("verdict") != OK)
        .select(key_column, "verdict")
        .orderBy(key_column)
    )
    print(f"published: {results.filter(F.col('verdict') == OK).count()}")
    if first := rejected.first():
        _show(rejected)
        raise ContractViolation(
            first.verdict,
            f"{first[key_column]} is the first of {rejected.count()} rejected",
        )


def _land(spark: SparkSession, given: Namespace) -> None:
    """Land one source file in the raw zone, by default for today."""
    print(
        land_file(
            spark, given.source, given.raw, given.date, given.dataset, given.force
        )
    )


def _publish(spark: SparkSession, given: Namespace) -> None:
    """Conform, validate and publish one landed workbook, by default today's."""
    paths = given.raw, given.silver
    _print_profile(
        publish_landed(
            spark, *paths, given.date, given.source_name, given.dataset, given.sheet
        )
    )


def _ingest(spark: SparkSession, given: Namespace) -> None:
    """Land one workbook and publish it."""
    paths = given.source, given.raw, given.silver
    _print_profile(
        ingest_file(spark, *paths, given.date, given.dataset, given.force, given.sheet)
    )


def _publish_all(spark: SparkSession, given: Namespace) -> None:
    """Overwrite one ingest date in silver with all of its valid raw workbooks."""
    _report_validation_results(
        publish_workbooks(spark, given.raw, given.silver, given.date, given.sheet),
        "source_path",
    )


def _publish_csv(spark: SparkSession, given: Namespace) -> None:
    """Publish one CSV extract of any size as an ingest date partition."""
    extract = read_csv_rows(spark, given.source, given.multi_line)
    _print_profile(publish_extract(extract, given.silver, given.date))


def _backfill(spark: SparkSession, given: Namespace) -> None:
    """Backfill silver from a raw table's ingest dates (default: all), rejecting any date with invalid rows."""
    _report_validation_results(
        backfill(spark, given.raw, given.silver, given.date), "ingest_date"
    )


def _quarantine(spark: SparkSession, given: Namespace) -> None:
    """Publish the valid rows of a raw table and quarantine the rest."""
    for table in publish_with_quarantine(
        spark, given.raw, given.silver, given.quarantine, given.date
    ):
        print(f"{table.path} holds {table.read().count()} rows")


def _watch(spark: SparkSession, given: Namespace) -> None:
    """Publish workbooks as they arrive in a drop folder."""
    drain(
        watch_folder(
            spark,
            given.source,
            given.silver,
            given.checkpoint,
            given.every,
            given.sheet,
        )
    )


def _counts(spark: SparkSession, given: Namespace) -> None:
    """Backfill silver from a raw table, then publish the birth counts."""
    _, validation_results = raw_to_gold(spark, given.raw, given.silver, given.gold)
    _report_validation_results(validation_results, "ingest_date")


def _read_lookup_tables(spark: SparkSession, given: Namespace) -> list[DataFrame]:
    return [
        read_table(spark, given.data, name) for name in ("hospitals", "municipalities")
    ]


def _statistics(spark: SparkSession, given: Namespace) -> None:
    """Publish all birth statistics tables from silver."""
    print(
        *publish_statistics(
            Table.open(spark, given.silver),
            *_read_lookup_tables(spark, given),
            given.gold,
        ),
        sep="\n",
    )


def _star(spark: SparkSession, given: Namespace) -> None:
    """Publish silver's current births as a star schema."""
    publish_star(
        get_current_births(Table.open(spark, given.silver)),
        *_read_lookup_tables(spark, given),
        given.gold,
    )


def _export(spark: SparkSession, given: Namespace) -> None:
    """Stage silver's ingest dates (default: all) as CSV files for a bulk loader, and list the files."""
    silver = Table.open(spark, given.silver)
    dates = _get_ingest_dates(given)
    exported = export_rows(silver.read(dates), given.stage, silver.log(dates))
    _show(files_to_load(exported, dates))


def _load(spark: SparkSession, given: Namespace) -> None:
    """Load silver's ingest dates (default: all) into a warehouse table."""
    _show(
        load_catalog_table(
            Table.open(spark, given.silver), given.into, _get_ingest_dates(given)
        )
    )


def _verify(spark: SparkSession, given: Namespace) -> None:
    """Verify the checksums of raw zone files, by default for all ingest dates."""
    if (
        damaged := verify_raw_zone(spark, given.raw, _get_ingest_dates(given))
        .filter("state != 'intact'")
        .first()
    ):
        raise IntegrityError(f"a raw file is {damaged.state}: {damaged.asDict()}")


def _audit(spark: SparkSession, given: Namespace) -> None:
    """Show leftovers from interrupted runs in file-based zones, where _SUCCESS marks a committed date partition."""
    paths = {"raw": given.raw, "silver": given.silver}
    zones = [
        (given.dataset, layer, Location(spark, path).uri())
        for layer, path in paths.items()
    ]
    entries = stage(
        list_zones(spark.createDataFrame(zones, ["dataset_id", "layer", "uri"]))
    )
    _show(folder_states(entries).filter("state != 'committed' OR ingest_date IS NULL"))
    _show(folders_to_rerun(entries))


def _compact(spark: SparkSession, given: Namespace) -> None:
    """Compact a table, and list the directories that readers no longer need."""
    table = Table.open(spark, given.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query against a directory of register tables."""
    result = all_queries()[given.name](spark, given.data)
    if given.out:
        result.write.parquet(given.out)
    else:
        _show(result)


_COMMANDS = {
    "land": (_land, "source --raw --date --dataset --force"),
    "publish": (
        _publish,
        "--raw --silver --date --source-name --dataset --sheet --plain",
    ),
    "ingest": (
        _ingest,
        "source --raw --silver --date --dataset --force --sheet --plain",
    ),
    "publish-all": (_publish_all, "--raw --silver --date --sheet --plain"),
    "publish-csv": (_publish_csv, "source --silver --date --multi-line --plain"),
    "backfill": (_backfill, "--raw --silver --date --plain"),
    "quarantine": (_quarantine, "--raw --silver --quarantine --date --plain"),
    "watch": (_watch, "source --silver --checkpoint --every --sheet"),
    "counts": (_counts, "--raw --silver --gold"),
    "statistics": (_statistics, "--silver --data --gold"),
    "star": (_star, "--silver --data --gold"),
    "export": (_export, "--silver --stage --date"),
    "load": (_load, "--silver --into --date"),
    "verify": (_verify, "--raw --date"),
    "audit": (_audit, "--raw --silver --dataset"),
    "compact": (_compact, "table"),
    "query": (_query, "name --data --out"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storkline", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for so many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _run_command(spark: SparkSession, given: Namespace) -> None:
    """Run the command and sync the plain Parquet copy, even on failure, since valid input may have been published."""
    try:
        given.run(spark, given)
    finally:
        if getattr(given, "plain", None) and Table(spark, given.silver).exists():
            sync_dated_folders(Table.open(spark, given.silver), given.plain)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in `argv` (default: the process arguments) and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        _run_command(get_session(args.local), args)
    except (MissingInput, ContractViolation, IntegrityError) as error:
        print(f"storkline: {error}", file=sys.stderr)
        return 1
    return 0
