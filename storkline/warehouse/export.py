"""Stage rows as CSV files for a warehouse bulk loader.

The table's commit log serves as the manifest: it lists every current file with its row count, and the
accompanying commit marker records the schema and CSV dialect.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from storkline.errors import IntegrityError
from storkline.storage.scratch import scratch_scope, stage
from storkline.storage.table import Table, is_clustered, task_row_counts

# RFC 4180 quoting with LF line endings. An empty field means null, as cleaned strings are never empty.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000


@scratch_scope()
def export_rows(
    rows: DataFrame, stage_path: str, dates: DataFrame | None = None
) -> Table:
    """Export cleaned rows by ingest date, replacing previous exports of those dates.

    Nested columns are serialized as JSON. The files are read back and committed only if the row count for every
    date matches the input; rows with a null date count as missing. `dates` can list additional ingest dates whose
    previous exports should be cleared.
    """
    options = CSV_OPTIONS | {"maxRecordsPerFile": str(ROWS_PER_FILE)}
    table = Table(
        rows.sparkSession, stage_path, "ingest_date", file_format="csv", options=options
    )
    nested_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    task_counts = stage(task_row_counts(rows))
    clustered = is_clustered(rows, shares=task_counts)
    write_result = table.write(
        rows.withColumns({name: F.to_json(name) for name in nested_columns}), clustered
    )
    files = write_result.rows.select("ingest_date", F.input_file_name().alias("file"))
    manifest = stage(
        files.groupBy("ingest_date", "file").agg(F.count("*").alias("row_count"))
    )

    expected_counts = task_counts.select(
        "ingest_date", F.col("row_count").alias("offered")
    )
    actual_counts = manifest.dropna(subset="ingest_date").select(
        "ingest_date", F.col("row_count").alias("found")
    )
    by_date = expected_counts.unionByName(
        actual_counts, allowMissingColumns=True
    ).groupBy("ingest_date")
    totals = by_date.agg(
        F.sum("offered").alias("offered"), F.sum("found").alias("found")
    )
    if mismatch := totals.filter("NOT offered <=> found").first():
        raise IntegrityError(
            f"{mismatch.ingest_date}: exported {mismatch.offered} rows but read back {mismatch.found}"
        )
    if dates is not None:
        manifest = manifest.join(
            dates.select("ingest_date").distinct(), "ingest_date", "full"
        ).fillna({"row_count": 0})
    table.commit(write_result, manifest)
    return table


def files_to_load(export_table: Table, dates: list[date] | None = None) -> DataFrame:
    """Return the current export files and their row counts, optionally filtered to the given ingest dates."""
    return (
        export_table.log(dates)
        .dropna(subset="file")
        .select("ingest_date", "file", "row_count")
    )
