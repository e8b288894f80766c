"""Tests for the star schema, staged file exports and catalog table loads."""

import csv
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from storkline.errors import IntegrityError
from storkline.operators.versions import current_births
from storkline.storage.table import Table
from storkline.warehouse.export import export_rows, files_to_load
from storkline.warehouse.load import load_catalog_table
from storkline.warehouse.star import (
    DIMENSION_KEYS,
    PROFILE_COLUMNS,
    check_keys,
    publish_star,
    read_star,
)
from tests import by_hand
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_rows_equal,
    birth,
    make_dataframe,
    parametrize_queries,
    read_table_rows,
)


def notes(spark, *rows):
    return spark.createDataFrame(
        rows, "row_id bigint, note string, ingest_date date"
    ).coalesce(1)


@parametrize_queries("warehouse_star_schema")
def test_star_schema_join_matches_current_births(result, data_dir):
    hospital_names = {
        row["hospital_id"]: row["hospital_name"]
        for row in read_table_rows(data_dir, "hospitals")
    }
    expected = [
        (
            row["row_id"],
            hospital_names.get(row["hospital_id"]),
            *map((row["residence"] or {}).get, ("municipality_name", "department")),
            by_hand.birth_date(row["fecha_nacimiento"]),
            row["edad_madre"],
            row["edad_padre"],
            *[by_hand.label(row[name]) for name in PROFILE_COLUMNS],
        )
        for row in by_hand.current_births(data_dir)
    ]
    assert_rows_equal([row[:7] + row[8:] for row in result.rows], expected)
    keys, profiles = zip(*{(row.profile_key, row[8:]) for row in result.rows})
    assert None not in keys and len(keys) == len(set(keys)) == len(set(profiles))


def test_reload_preserves_existing_dimension_keys(spark, tmp_path):
    def publish_and_read_keys(*rows):
        births_df = current_births(make_dataframe(spark, "birth_rows", rows))
        publish_star(
            births_df,
            make_dataframe(spark, "hospitals", []),
            make_dataframe(spark, "municipalities", []),
            str(tmp_path),
        )
        return set(
            read_star(spark, str(tmp_path))
            .select("row_id", *DIMENSION_KEYS.values())
            .collect()
        )

    existing_birth = birth(2, sexo="M", fecha_nacimiento="2023-12-24")
    assert publish_and_read_keys(existing_birth) < publish_and_read_keys(
        birth(1, sexo="F", hospital_id=0, fecha_nacimiento="2023-01-01"), existing_birth
    )


@pytest.mark.parametrize("members", [[], [1, 1]])
def test_check_keys_rejects_missing_or_duplicate_dimension_rows(spark, members):
    fact_df = spark.createDataFrame([(1, 1, 1, 1)], list(DIMENSION_KEYS.values()))
    dim_date_df = spark.createDataFrame(members, "bigint").toDF("date_key")
    with pytest.raises(IntegrityError, match="date_key 1"):
        check_keys(
            fact_df, dict.fromkeys(DIMENSION_KEYS, fact_df) | {"dim_date": dim_date_df}
        )


def test_reexport_overwrites_date_partitions_and_writes_standard_csv(spark, tmp_path):
    special_chars_note = 'NA, "dijo"\\\r\n👶'
    export_rows(
        notes(spark, (1, "old", DAY_1), (2, None, DAY_2), (4, "gone", DAY_3)),
        str(tmp_path),
    )
    exported = export_rows(
        notes(spark, (3, special_chars_note, DAY_1)),
        str(tmp_path),
        dates=notes(spark, (0, "", DAY_3)),
    )
    assert_rows_equal(
        exported.read(), [(2, None, DAY_2), (3, special_chars_note, DAY_1)]
    )

    records = []
    for entry in files_to_load(exported).orderBy("ingest_date").collect():
        with Path(urlparse(entry.file).path).open(encoding="utf-8", newline="") as file:
            records.append((entry.row_count, list(csv.reader(file))))
    assert records == [
        (1, [["row_id", "note"], ["3", special_chars_note]]),
        (1, [["row_id", "note"], ["2", ""]]),
    ]


def test_export_scans_source_twice_and_writes_one_file_per_date(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def make_row_and_count_read(row_id):
        rows_read.add(1)
        return row_id, date(2024, 1, 1 + row_id % 10)

    source_rdd = spark.sparkContext.range(200, numSlices=8).map(make_row_and_count_read)
    exported = export_rows(
        spark.createDataFrame(source_rdd, "row_id bigint, ingest_date date"),
        str(tmp_path),
    )
    assert rows_read.value == 2 * 200
    assert_rows_equal(files_to_load(exported).select("row_count"), [(20,)] * 10)


def test_export_accepts_empty_input_and_preserves_duplicates_and_nulls(spark, tmp_path):
    assert export_rows(notes(spark), str(tmp_path)).read().isEmpty()
    rows = [(1, "a", DAY_1), (1, "a", DAY_1), (None, None, DAY_1), (1, None, DAY_2)]
    assert_rows_equal(export_rows(notes(spark, *rows), str(tmp_path)).read(), rows)


def test_export_rejects_null_dates_and_rows_in_wrong_partition(
    spark, tmp_path, monkeypatch
):
    exported = export_rows(notes(spark, (1, "old", DAY_1)), str(tmp_path))
    with pytest.raises(
        IntegrityError, match="None: exported 1 rows but read back None"
    ):
        export_rows(notes(spark, (2, "a", DAY_1), (3, "b", None)), str(tmp_path))

    def write_to_wrong_partition(table, rows, clustered, original_write=Table.write):
        return original_write(
            table, rows.withColumn("ingest_date", F.lit(DAY_1)), clustered
        )

    monkeypatch.setattr(Table, "write", write_to_wrong_partition)
    with pytest.raises(IntegrityError, match="exported 1 rows but read back (2|None)"):
        export_rows(notes(spark, (2, "a", DAY_1), (3, "b", DAY_2)), str(tmp_path))
    assert_rows_equal(exported.read(), [(1, "old", DAY_1)])


def test_catalog_reload_overwrites_date_partitions_without_duplicates(spark, tmp_path):
    silver = Table(spark, str(tmp_path / "silver"), "ingest_date")
    silver.publish(notes(spark, (1, "a", DAY_1), (2, "a", DAY_2), (3, "a", DAY_3)))
    load_catalog_table(silver, "loaded_notes", location=str(tmp_path / "warehouse"))

    dates_df = spark.createDataFrame([(DAY_1,), (DAY_2,)], "ingest_date date")
    silver.publish(notes(spark, (1, "b", DAY_1), (4, "b", DAY_1)), dates_df)
    assert_rows_equal(
        load_catalog_table(silver, "loaded_notes", [DAY_1, DAY_2]),
        [(DAY_1, 2, 2), (DAY_2, 0, 0)],
    )
    assert_rows_equal(
        spark.table("loaded_notes"), [(1, "b", DAY_1), (4, "b", DAY_1), (3, "a", DAY_3)]
    )
