"""Tests for raw zone ingestion across reruns and interruptions."""

import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from storkline.errors import MissingInput
from storkline.jobs.landing import land, land_file, land_rows, raw_zone, resume_landing
from storkline.quality.zones import verify_raw_zone
from storkline.storage.scratch import stage
from tests.support import (
    DAY_1,
    DAY_2,
    NOON,
    Stopped,
    assert_rows_equal,
    snapshot_files,
    make_dataframe,
)


@pytest.fixture
def raw(tmp_path):
    return str(tmp_path / "raw")


def make_workbooks_df(spark, **contents):
    files = [
        {"source_path": f"/drop/{name}", "modified_at": NOON, "content": data}
        for name, data in contents.items()
    ]
    return make_dataframe(spark, "workbooks", files)


def make_run_requests_df(spark, *file_names):
    defaults = {"dataset_id": 1, "requested_at": NOON, "ingest_date_text": str(DAY_1)}
    rows = [
        defaults | {"request_id": i, "source_path": f"/drop/{name}"}
        for i, name in enumerate(file_names)
    ]
    return make_dataframe(spark, "run_requests", rows)


def read_landed_files(spark, raw_path):
    return dict(
        raw_zone(spark, raw_path).read().select("file_name", "content").collect()
    )


def test_land_file_copies_source_unchanged_and_overwrites_only_when_forced(
    spark, tmp_path, raw
):
    source = tmp_path / "año [1] 100%.xlsx"
    source.write_bytes(b"\x00first\xff")
    os.utime(source, (0, 86_400))
    assert land_file(spark, str(source), raw) == "landed"
    landed_df = (
        raw_zone(spark, raw)
        .read()
        .select("ingest_date", "file_name", "modified_at", "content")
    )
    assert_rows_equal(
        landed_df, [(date.today(), source.name, datetime(1970, 1, 2), b"\x00first\xff")]
    )

    files_before = snapshot_files(raw)
    source.write_bytes(b"")
    assert land_file(spark, str(source), raw) == "skipped"
    assert snapshot_files(raw) == files_before
    assert land_file(spark, str(source), raw, force=True) == "landed"
    assert read_landed_files(spark, raw) == {source.name: b""}


def test_missing_source_or_invalid_date_writes_nothing(spark, tmp_path, raw):
    with pytest.raises(MissingInput):
        land_file(spark, str(tmp_path / "absent.xlsx"), raw, DAY_1)
    with pytest.raises(ValueError):
        land_file(spark, __file__, raw, "ayer")
    assert not os.path.exists(raw)


def test_restart_reprocesses_only_uncommitted_files(spark, raw, stop_before_commit):
    land(make_run_requests_df(spark, "a"), make_workbooks_df(spark, a=b"old"), raw)
    stop_before_commit(raw)
    with pytest.raises(Stopped):
        land(
            make_run_requests_df(spark, "a", "b"),
            make_workbooks_df(spark, a=b"stopped", b=b"stopped"),
            raw,
        )

    report = land(
        make_run_requests_df(spark, "a", "b"), make_workbooks_df(spark, b=b"newer"), raw
    )
    assert_rows_equal(
        report.select("file_name", "status", "size_bytes"),
        [("a", "skipped", 3), ("b", "landed", 5)],
    )
    assert read_landed_files(spark, raw) == {"a": b"old", "b": b"newer"}


def test_committed_file_is_reingested_when_data_is_missing(spark, tmp_path, raw):
    land(make_run_requests_df(spark, "a"), make_workbooks_df(spark, a=b"old"), raw)
    shutil.rmtree(next(tmp_path.glob("raw/commit_id=*")))
    assert verify_raw_zone(spark, raw).first().state == "missing"
    assert (
        land(make_run_requests_df(spark, "a"), make_workbooks_df(spark, a=b"new"), raw)
        .first()
        .status
        == "landed"
    )
    assert read_landed_files(spark, raw) == {"a": b"new"}


def test_one_source_lands_for_thousands_of_datasets(spark, raw):
    requests_df = make_run_requests_df(spark, *["a"] * 2500, "b").withColumn(
        "dataset_id", F.col("request_id")
    )
    report = land(requests_df, make_workbooks_df(spark, a=b"a", b=b"bb"), raw)
    assert_rows_equal(
        report.groupBy("status", "size_bytes").count(),
        [("landed", 1, 2500), ("landed", 2, 1)],
    )


def test_verify_raw_zone_detects_modified_file(spark, tmp_path, raw):
    land(
        make_run_requests_df(spark, "a", "b"),
        make_workbooks_df(spark, a=b"a", b=b"b"),
        raw,
    )
    partition_dir = str(next(tmp_path.glob("raw/commit_id=*/ingest_date=*")))
    stage(spark.read.parquet(partition_dir)).withColumn(
        "content", F.lit(b"a")
    ).write.parquet(partition_dir, mode="overwrite")
    assert_rows_equal(
        verify_raw_zone(spark, raw, [DAY_1]).select("file_name", "state"),
        [("a", "intact"), ("b", "altered")],
    )


def test_resume_writes_only_files_missing_from_listing(spark, raw):
    base_entry = {
        "dataset_id": 1,
        "layer": "raw",
        "folder": f"ingest_date={DAY_1}",
        "modified_at": NOON,
    }
    entries = make_dataframe(
        spark,
        "zone_entries",
        [base_entry | {"entry_name": name} for name in ("_SUCCESS", "a")],
    )
    resume_landing(
        make_run_requests_df(spark, "a", "b", "c"),
        make_workbooks_df(spark, a=b"a", b=b"b"),
        entries,
        raw,
    )
    assert read_landed_files(spark, raw) == {"b": b"b"}


def test_land_rows_preserves_headers_and_is_idempotent_per_date_and_source(spark, raw):
    columns = ["ingest_date", "source", " Año, (nº)\n"]
    land_rows(spark.createDataFrame([(DAY_1, "a", " N/A")], columns), raw, "source")
    rerun_df = spark.createDataFrame(
        [(DAY_1, "a", "changed"), (DAY_1, "b", ""), (DAY_2, "a", None)], columns
    )
    landed_df = land_rows(rerun_df, raw, "source").read()
    assert landed_df.columns == columns
    assert_rows_equal(
        landed_df, [(DAY_1, "a", " N/A"), (DAY_1, "b", ""), (DAY_2, "a", None)]
    )

    files_before = snapshot_files(raw)
    land_rows(rerun_df, raw, "source")
    assert snapshot_files(raw) == files_before
