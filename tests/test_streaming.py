"""Tests that streaming jobs produce the same tables when input arrives in batches with crashes in between."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storkline.errors import ContractViolation
from storkline.register import REGISTER_COLUMNS
from storkline.sources.tables import read_table, stream_table
from storkline.storage.table import Table
from storkline.streaming import births, landing, monitors, running, silver
from storkline.streaming.running import drain
from tests import by_hand
from tests.support import assert_rows_equal, birth, fetch_sql_rows, write_tables


class TwoBatchSource:
    """Streaming source that delivers the edge-case tables in two batches."""

    def __init__(self, spark, data_dir, folder, stop_before_commit):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = folder
        self._stop = stop_before_commit
        self._names = set()
        self.out = str(folder / "out")
        self.checkpoint = str(folder / "checkpoint")

    def stream(self, name):
        self._names.add(name)
        (self._folder / f"{name}.parquet").mkdir(exist_ok=True)
        return stream_table(self._spark, str(self._folder), name)

    def static(self, name):
        return read_table(self._spark, self._data_dir, name)

    def deliver(self, batch_index):
        for name in self._names:
            table = pq.read_table(f"{self._data_dir}/{name}.parquet")
            pq.write_table(
                table[batch_index::2],
                self._folder / f"{name}.parquet" / f"{batch_index}.parquet",
            )

    def run(self, start_query):
        """Process the first batch, crash before the second is committed to the output table, then restart."""
        self.deliver(0)
        drain(start_query())
        self.deliver(1)
        self._stop(f"{self.out}/_commits")
        with pytest.raises(StreamingQueryException, match="Stopped"):
            drain(start_query())
        drain(start_query())

    def forget_last_batch(self):
        """Delete the last checkpoint commits to simulate a crash after a batch is written but before it is checkpointed."""
        for commit_file in self._folder.glob("checkpoint/**/commits/*1*"):
            commit_file.unlink()

    def replay(self, start_query):
        self.forget_last_batch()
        drain(start_query())

    def output(self):
        return Table.open(self._spark, self.out).read()

    def expected(self, query_name):
        return fetch_sql_rows(query_name, self._data_dir)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, stop_before_commit):
    return TwoBatchSource(spark, awkward_dir, tmp_path, stop_before_commit)


def test_landing_recovers_from_crash(spark, feed):
    requests_df = feed.stream("run_requests")
    feed.run(
        lambda: landing.start_landing(
            requests_df, feed.static("workbooks"), feed.out, feed.checkpoint
        )
    )
    expected = [row[:5] for row in feed.expected("stream_raw_landing")]
    assert_rows_equal(
        landing.read_landed_files(spark, feed.out).drop("source_path", "sha256"),
        expected,
    )
    assert spark.read.parquet(*feed.output().inputFiles()).count() == len(expected)
    reasons_df = (
        landing.request_log(spark, feed.out).read().select("set_aside_for").distinct()
    )
    assert_rows_equal(reasons_df, [(None,), ("invalid_date",), ("missing_source",)])


def test_workbook_stream_recovers_from_crash(spark, feed, awkward_dir, monkeypatch):
    monkeypatch.setattr(running, "BATCHES_PER_COMPACTION", 2)
    workbooks_df = feed.stream("workbooks")
    feed.run(lambda: silver.start_workbooks(workbooks_df, feed.out, feed.checkpoint))
    expected = [
        (
            file["source_path"],
            sheet.verdict,
            sheet.row_count if sheet.verdict == "ok" else 0,
        )
        for file, sheet in by_hand.sheets(awkward_dir, "workbooks")
    ]
    assert_rows_equal(
        silver.workbook_outcomes(spark, feed.out).drop("ingest_date"), expected
    )
    assert feed.output().count() == sum(row_count for *_, row_count in expected)


def test_rows_are_written_to_silver_or_quarantine_exactly_once(spark, feed, tmp_path):
    stream_df = feed.stream("birth_rows")
    quarantine_dir = str(tmp_path / "quarantine")
    with pytest.raises(ContractViolation, match="sexo"):
        silver.start_rows(
            stream_df.drop("sexo"), feed.out, quarantine_dir, feed.checkpoint
        )
    for prepare in (
        lambda: feed.deliver(0),
        lambda: feed.deliver(1),
        feed.forget_last_batch,
    ):
        prepare()
        drain(*silver.start_rows(stream_df, feed.out, quarantine_dir, feed.checkpoint))

    valid_df = spark.read.parquet(feed.out).select(
        "row_id", "hospital_id", "ingest_date", *REGISTER_COLUMNS
    )
    assert_rows_equal(valid_df, feed.expected("stream_silver_rows"))
    quarantined_df = spark.read.parquet(quarantine_dir).filter(
        "size(broken_rules) > 0 AND raw.row_id = row_id"
    )
    assert (
        valid_df.count() + quarantined_df.count() == feed.static("birth_rows").count()
    )


def test_contract_monitor_recovers_from_crash_and_replay(feed):
    stream_df = feed.stream("birth_rows")
    for step in (feed.run, feed.replay):
        step(
            lambda: monitors.start_contract_monitor(
                stream_df, feed.out, feed.checkpoint
            )
        )
    assert_rows_equal(feed.output(), feed.expected("stream_contract_monitor"))
    assert not Path(feed.checkpoint, "state").exists()


def test_upsert_recovers_from_crash(feed):
    stream_df = feed.stream("birth_rows")
    feed.run(lambda: births.start_upsert(stream_df, feed.out, feed.checkpoint))
    assert_rows_equal(feed.output(), feed.expected("stream_births_upsert"))


def test_daily_counts_recover_from_crash_and_replay(feed):
    inputs = (
        feed.stream("birth_rows"),
        feed.static("hospitals"),
        feed.static("municipalities"),
    )
    for step in (feed.run, feed.replay):
        step(lambda: births.start_daily_counts(*inputs, feed.out, feed.checkpoint))
    assert_rows_equal(feed.output(), feed.expected("stream_daily_births"))


def test_daily_counts_split_birth_year_partition_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(births, "_BIRTHS_PER_TASK", 100, raising=False)
    rows = [
        birth(n, numero_certificado=n % 1000, fecha_nacimiento="2023-12-01")
        for n in range(1500)
    ]
    data_dir = write_tables(tmp_path, birth_rows=rows)
    output_dir = tmp_path / "out"
    dimension_dfs = [
        read_table(spark, data_dir, name) for name in ("hospitals", "municipalities")
    ]
    stream_df = stream_table(spark, data_dir, "birth_rows")
    drain(
        births.start_daily_counts(
            stream_df, *dimension_dfs, str(output_dir), str(tmp_path / "checkpoint")
        )
    )

    assert_rows_equal(
        Table.open(spark, str(output_dir)).read(),
        [(None, date(2023, 12, 1), 1000, 1000)],
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in output_dir.glob("_seen/*/birth_year=2023/*.parquet")
    ]
    assert sum(rows_per_file) == 1000 and max(rows_per_file) <= 150


def test_extract_completion_recovers_from_crash_and_replay(spark, feed):
    inputs = feed.stream("extracts"), feed.stream("birth_rows")
    for step in (feed.run, feed.replay):
        step(
            lambda: monitors.start_completion_ledger(*inputs, feed.out, feed.checkpoint)
        )
    assert_rows_equal(
        monitors.extract_statuses(spark, feed.out),
        feed.expected("stream_extract_completion"),
    )
