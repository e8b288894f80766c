"""Tests that incremental loads produce the same tables regardless of batching, reruns or interruptions."""

from collections import Counter
from tempfile import mkdtemp

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storkline.gold.counts import raw_to_gold, refresh_counts
from storkline.jobs.certificates import extend_history, upsert_certificates, versions
from storkline.sources.tables import read_table, table_path
from storkline.storage.table import Table
from tests import by_hand
from tests.awkward import DATES
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    Stopped,
    assert_rows_equal,
    birth,
    snapshot_files,
    make_dataframe,
    fetch_sql_rows,
)


@pytest.fixture
def dates(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "birth_rows")
    return lambda *indices: df.filter(
        F.col("ingest_date").isin([DATES[i] for i in indices])
    )


@pytest.fixture
def odd_rows(spark):
    """Return synthetic rows with null keys, null strings, duplicates and reused row IDs."""
    records = [
        (1, 10, DAY_1, "F"),
        (1, 10, DAY_1, "F"),
        (2, 10, DAY_1, None),
        (1, 10, DAY_2, None),
        (3, 10, DAY_3, "M"),
        (4, 21, DAY_1, "F"),
        (4, 20, DAY_1, "M"),
        (4, None, DAY_1, "F"),
        (None, 30, DAY_3, "F"),
        (None, 31, DAY_3, "F"),
        (5, 40, None, "F"),
        (5, 40, None, "F"),
        (6, 40, DAY_2, "M"),
    ]
    rows = [
        birth(row_id, numero_certificado=cert_no, ingest_date=day, sexo=sex)
        for row_id, cert_no, day, sex in records
    ]
    return make_dataframe(spark, "birth_rows", rows)


def test_upsert_handles_out_of_order_batches_and_interruption(
    dates, awkward_dir, tmp_path, stop_before_commit
):
    table = upsert_certificates(dates(1, 3), str(tmp_path))
    committed = table.read().collect()
    stop_before_commit(tmp_path)
    with pytest.raises(Stopped):
        upsert_certificates(dates(0, 4), str(tmp_path))
    assert_rows_equal(table.read(), committed)

    upsert_certificates(dates(0, 1, 2, 4), str(tmp_path))
    assert_rows_equal(table.read(), fetch_sql_rows("births_upsert", awkward_dir))
    files_before = snapshot_files(tmp_path)
    upsert_certificates(dates(2), str(tmp_path))
    assert snapshot_files(tmp_path) == files_before


def test_upsert_deduplicates_by_row_id_and_date_keeping_lowest_certificate(
    odd_rows, tmp_path
):
    def upsert_batches(*batches):
        path = mkdtemp(dir=tmp_path)
        for batch in batches:
            table = upsert_certificates(batch, path)
        return table.read().select(
            "numero_certificado", "row_id", "first_ingest_date", "versions", "sexo"
        )

    expected = [
        (10, 3, DAY_1, 4, "M"),
        (20, 4, DAY_1, 1, "M"),
        (30, None, DAY_3, 1, "F"),
        (40, 6, DAY_2, 2, "M"),
    ]
    assert_rows_equal(upsert_batches(odd_rows), expected)
    assert_rows_equal(
        upsert_batches(odd_rows.limit(0), odd_rows.filter("row_id < 5"), odd_rows),
        expected,
    )
    assert_rows_equal(upsert_batches(odd_rows.distinct()), expected)


def test_history_extends_incrementally_by_ingest_date(dates, awkward_dir, tmp_path):
    snapshot = (
        versions(extend_history(dates(0, 1), str(tmp_path)))
        .filter("is_current")
        .select("row_id")
        .collect()
    )
    for batch in (dates(1, 2, 3, 4), dates(3)):
        history = extend_history(batch, str(tmp_path))
    assert_rows_equal(
        versions(history), fetch_sql_rows("certificate_history", awkward_dir)
    )
    assert_rows_equal(versions(history, as_of=DATES[1]).select("row_id"), snapshot)


def test_history_handles_empty_input_and_edge_case_rows(odd_rows, tmp_path):
    assert versions(extend_history(odd_rows.limit(0), str(tmp_path))).isEmpty()
    history = versions(extend_history(odd_rows, str(tmp_path)))
    assert_rows_equal(
        history.select(
            "numero_certificado",
            "version_no",
            "row_id",
            "valid_from",
            "valid_to",
            "sexo",
        ),
        [
            (10, 1, 2, DAY_1, DAY_3, None),
            (10, 2, 3, DAY_3, None, "M"),
            (20, 1, 4, DAY_1, None, "M"),
            (21, 1, 4, DAY_1, None, "F"),
            (30, 1, None, DAY_3, None, "F"),
            (31, 1, None, DAY_3, None, "F"),
            (40, 1, 5, None, DAY_2, "F"),
            (40, 2, 6, DAY_2, None, "M"),
        ],
    )


@pytest.mark.parametrize(
    ("job", "read", "query"),
    [
        (upsert_certificates, Table.read, "births_upsert"),
        (extend_history, versions, "certificate_history"),
    ],
)
def test_result_is_independent_of_batching_and_order(
    dates, awkward_dir, tmp_path, job, read, query
):
    late_df = dates(1, 3, 4).filter("received_at >= '2024-03-11'")
    all_df = dates(0, 1, 2, 3, 4)
    job(late_df.union(late_df), str(tmp_path))
    job(all_df.filter("row_id % 4 != 0"), str(tmp_path)).compact()
    assert_rows_equal(
        read(job(all_df.filter("row_id % 4 = 0"), str(tmp_path))),
        fetch_sql_rows(query, awkward_dir),
    )


def test_upsert_writes_are_proportional_to_batch_size(spark, tmp_path):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("**/commit_id=*/**/*.parquet")
        )

    upsert_certificates(
        make_dataframe(spark, "birth_rows", map(birth, range(500))), str(tmp_path)
    )
    count_before = count_stored_rows()
    corrections = [birth(1000 + n, numero_certificado=100 * n) for n in range(6)]
    table = upsert_certificates(
        make_dataframe(spark, "birth_rows", corrections), str(tmp_path)
    )
    assert count_stored_rows() - count_before == 2 * len(corrections)
    assert_rows_equal(table.read().groupBy("versions").count(), [(1, 496), (2, 5)])


def test_refreshed_counts_match_full_recomputation(
    dates, awkward_dir, tmp_path, stop_before_commit
):
    refresh_counts(dates(0, 1, 4), str(tmp_path))
    stop_before_commit(tmp_path / "revisions")
    with pytest.raises(Stopped):
        refresh_counts(dates(2), str(tmp_path))
    counts, revisions = refresh_counts(dates(3, 4), str(tmp_path))

    assert_rows_equal(
        revisions, fetch_sql_rows("gold_incremental_refresh", awkward_dir)
    )
    totals = Counter(
        (row["ano"], row["periodo_de_reporte"])
        for row in by_hand.current_births(awkward_dir)
    )
    assert_rows_equal(
        counts, [(*period, birth_count) for period, birth_count in totals.items()]
    )


def test_restart_between_silver_and_gold_produces_same_counts(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    paths = (
        table_path(awkward_dir, "birth_rows"),
        str(tmp_path / "silver"),
        str(tmp_path / "gold"),
    )
    stop_before_commit(tmp_path / "gold")
    with pytest.raises(Stopped):
        raw_to_gold(spark, *paths)
    counts, validation_df = raw_to_gold(spark, *paths)
    assert_rows_equal(counts, fetch_sql_rows("raw_to_gold_counts", awkward_dir))
    assert_rows_equal(
        validation_df.filter("verdict != 'ok'").select("ingest_date"),
        [(DATES[1],), (DATES[2],)],
    )
