"""Tests for the CLI, run in-process with the test Spark session."""

import re

import pytest

from storkline.cli import main
from storkline.storage.table import Table
from storkline.streaming.silver import workbook_outcomes
from tests.support import (
    INVALID_ROW,
    DAY_1,
    DAY_2,
    GOOD_ROW,
    HEADERS,
    birth,
    csv_text,
    workbook,
    write_births,
)


@pytest.fixture
def storkline(spark, tmp_path, capsys):
    """Provide a CLI runner that expands '@' to a temp directory and returns (exit code, stdout + stderr)."""

    def run(command: str) -> tuple[int, str]:
        exit_code = main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return exit_code, "".join(capsys.readouterr())

    return run


def test_workbook_loads_into_warehouse_end_to_end(
    spark, storkline, tmp_path, awkward_dir
):
    (tmp_path / "Nacimientos.xlsx").write_bytes(
        workbook([*HEADERS, "Talla (cm)"], [*GOOD_ROW, 49.5])
    )
    assert storkline(f"land @Nacimientos.xlsx --raw @raw --date {DAY_1}") == (
        0,
        "landed\n",
    )
    assert storkline("verify --raw @raw") == (0, "")
    assert (
        "published 1 rows in 8 columns: ano,"
        in storkline(f"publish --raw @raw --silver @silver --date {DAY_1}")[1]
    )

    assert storkline(f"publish-all --raw @raw --silver @by_date --date {DAY_1}") == (
        0,
        "published: 1\n",
    )
    assert storkline("export --silver @silver --stage @stage")[0] == 0
    assert Table.open(spark, f"{tmp_path}/stage").read().first().talla_cm == "49.5"
    assert (
        storkline(f"load --silver @silver --into loaded_births --date {DAY_1}")[0] == 0
    )
    assert spark.table("loaded_births").count() == 1
    assert storkline(f"star --silver @silver --data {awkward_dir} --gold @star")[0] == 0
    assert (
        Table.open(spark, f"{tmp_path}/star/fact_birth").read().first().talla_cm == 49.5
    )


def test_exit_code_is_1_for_rejected_input_and_2_for_invalid_arguments(
    storkline, tmp_path
):
    exit_code, output = storkline("ingest @absent.xlsx --raw @raw --silver @silver")
    assert exit_code == 1 and "no source file" in output
    assert storkline("publish-all --raw @raw --silver @silver")[0] == 1

    write_births(tmp_path / "rows", birth(1), birth(2, ingest_date=DAY_2, ano="1999"))
    exit_code, output = storkline("backfill --raw @rows --silver @silver")
    assert (
        exit_code == 1 and "published: 1" in output and f"ano_range: {DAY_2}" in output
    )
    exit_code, output = storkline(
        "quarantine --raw @rows --silver @silver --quarantine @aside"
    )
    assert exit_code == 0 and "aside holds 1 rows" in output
    with pytest.raises(SystemExit, match="2"):
        storkline("land @a --raw @raw --date ayer")


def test_csv_extract_overwrites_partition_only_if_valid(spark, storkline, tmp_path):
    for rows, exit_code, expected_count in (
        ([GOOD_ROW], 0, 1),
        ([GOOD_ROW, INVALID_ROW], 1, 1),
        ([], 0, 0),
    ):
        (tmp_path / "extract.csv").write_text(csv_text(HEADERS, *rows), "utf-8")
        assert (
            storkline("publish-csv @extract.csv --silver @silver --plain @plain")[0]
            == exit_code
        )
        assert (
            spark.read.schema("ano bigint").parquet(f"{tmp_path}/plain").count()
            == expected_count
        )
        assert Table.open(spark, f"{tmp_path}/silver").read().count() == expected_count
    assert storkline("compact @silver")[1].count("ingest_date=") == 1


def test_watch_processes_each_file_once_and_reprocesses_modified_files(
    spark, storkline, tmp_path
):
    def run_watch():
        assert (
            storkline("watch @drop --silver @silver --checkpoint @checkpoint")[0] == 0
        )
        outcomes = workbook_outcomes(spark, f"{tmp_path}/silver").collect()
        return {
            row.source_path.rpartition("/")[2]: (row.verdict, row.published_rows)
            for row in outcomes
        }

    (folder := tmp_path / "drop" / "norte").mkdir(parents=True)
    for name in ("a.xlsx", "_a.xlsx", ".a.xlsx"):
        (folder / name).write_bytes(workbook(HEADERS, GOOD_ROW))
    (folder / "slow.xlsx").touch()
    published = dict.fromkeys(("a.xlsx", "_a.xlsx", ".a.xlsx"), ("ok", 1))
    assert run_watch() == published | {"slow.xlsx": ("unreadable", 0)}
    (folder / "slow.xlsx").write_bytes(workbook(HEADERS, GOOD_ROW, GOOD_ROW))
    assert run_watch() == published | {"slow.xlsx": ("ok", 2)}
    assert spark.read.parquet(f"{tmp_path}/silver").count() == 5


def test_statistics_and_star_schema_are_built_from_committed_silver(
    spark, storkline, tmp_path, awkward_dir
):
    assert (
        storkline(
            f"counts --raw {awkward_dir}/birth_rows.parquet --silver @silver --gold @counts"
        )[0]
        == 1
    )
    total_births = (
        Table.open(spark, f"{tmp_path}/counts")
        .read()
        .filter("grain = 'total'")
        .first()
        .births
    )
    for command in ("statistics", "star"):
        assert (
            storkline(f"{command} --silver @silver --data {awkward_dir} --gold @gold")[
                0
            ]
            == 0
        )

    assert (
        Table.open(spark, f"{tmp_path}/gold/fact_birth").read().count() == total_births
    )
    for name in (
        "maternal_age_bands",
        "birth_flows",
        "parent_education_matrix",
        "hospital_indicators",
    ):
        assert (
            sum(
                row.births
                for row in Table.open(spark, f"{tmp_path}/gold/{name}").read().collect()
            )
            == total_births
        )


def test_audit_reports_partition_status_for_plain_file_zones(storkline, tmp_path):
    files_by_date = {DAY_1: ["a.xlsx", "_SUCCESS"], DAY_2: ["a.xlsx"], "hoy": []}
    for day, names in files_by_date.items():
        (folder := tmp_path / "año" / f"ingest_date={day}").mkdir(parents=True)
        for name in names:
            (folder / name).touch()
    output = storkline("audit --raw @año --silver @silver")[1]
    findings = dict(
        re.findall(r"ingest_date=([\w-]+).*?(empty|uncommitted|never_run)", output)
    )
    assert findings == {
        str(DAY_1): "never_run",
        str(DAY_2): "uncommitted",
        "hoy": "empty",
    }


def test_query_command_prints_or_writes_results(
    spark, storkline, tmp_path, awkward_dir
):
    assert (
        "missing_required"
        in storkline(f"query required_columns_check --data {awkward_dir}")[1]
    )
    storkline(f"query required_columns_check --data {awkward_dir} --out @out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 65
