from math import ceil

import pytest

from storkline.jobs.silver_rows import BatchLoader
from storkline.plans.sql import load_sql
from storkline.register import MEASURES, TEXT_COLUMNS
from tests.support import (
    DAY_1,
    DAY_2,
    Stopped,
    assert_rows_equal,
    birth,
    connect_duckdb,
    snapshot_files,
    make_dataframe,
    parametrize_queries,
)


@pytest.fixture
def loader(spark, tmp_path):
    """Return a loader with three DAY_1 batches that share one row; the first also has a DAY_2 row."""
    loader = BatchLoader(spark, str(tmp_path))
    for batch_id in range(3):
        rows = [birth(0), *(birth(100 * batch_id + i) for i in range(1, 30))]
        loader.append(
            make_dataframe(
                spark,
                "birth_rows",
                rows + [birth(999, ingest_date=DAY_2)] * (batch_id == 0),
            ),
            batch_id,
        )
    return loader


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    loader, tmp_path
):
    rows = loader.silver.read().collect()
    day_2_files = list(tmp_path.glob(f"*/ingest_date={DAY_2}/*.parquet"))
    assert_rows_equal(loader.compact(), [(DAY_1, 3, 1), (DAY_2, 1, 1)])
    assert_rows_equal(loader.silver.read(), rows)
    assert list(tmp_path.glob(f"*/ingest_date={DAY_2}/*.parquet")) == day_2_files
    compacted_files = snapshot_files(tmp_path)
    loader.compact()
    assert snapshot_files(tmp_path) == compacted_files


def test_large_partition_is_split_by_target_file_size(loader, tmp_path):
    half_partition_bytes = ceil(
        sum(
            path.stat().st_size
            for path in tmp_path.glob(f"*/ingest_date={DAY_1}/*.parquet")
        )
        / 2
    )
    assert_rows_equal(
        loader.compact(half_partition_bytes), [(DAY_1, 3, 2), (DAY_2, 1, 1)]
    )
    assert_rows_equal(loader.compact(), [(DAY_1, 2, 1), (DAY_2, 1, 1)])
    assert loader.silver.read().count() == 91


def test_interrupted_compaction_preserves_files_and_completes_on_retry(
    loader, tmp_path, stop_before_commit
):
    rows = loader.silver.read().collect()
    original_files = snapshot_files(tmp_path)
    stop_before_commit(tmp_path)
    with pytest.raises(Stopped):
        loader.compact()
    assert original_files.items() <= snapshot_files(tmp_path).items()
    assert_rows_equal(loader.silver.read(), rows)
    assert_rows_equal(loader.compact(), [(DAY_1, 4, 1), (DAY_2, 1, 1)])
    assert_rows_equal(loader.silver.read(), rows)


def test_files_from_another_loader_are_reported_unused_but_not_deleted(
    spark, loader, tmp_path
):
    original_files = snapshot_files(tmp_path)
    second_loader = BatchLoader(spark, str(tmp_path))
    second_loader.compact()
    assert original_files.items() <= snapshot_files(tmp_path).items()
    assert (
        len(second_loader.silver.unused_folders()),
        second_loader.silver.read().count(),
    ) == (3, 91)


def test_recompaction_does_not_restore_overwritten_batch(spark, loader):
    loader.compact()
    loader.append(make_dataframe(spark, "birth_rows", [birth(7)]), 2)
    loader.compact(file_bytes=1000)
    assert loader.silver.read().count() == 62


@parametrize_queries("silver_compaction")
def test_each_partition_compacts_to_one_file_without_data_loss(result, query, data_dir):
    non_null_count_expr = " + ".join(
        f"count({name})" for name in (*TEXT_COLUMNS, *MEASURES)
    )
    expected_sql = f"""
        SELECT ingest_date, count(*), count(DISTINCT numero_certificado), {non_null_count_expr},
               count(DISTINCT hour(received_at) // 6), 1
        FROM ({load_sql("silver_conform")})
        WHERE coalesce(edad_madre BETWEEN 10 AND 60, true) AND coalesce(ano BETWEEN 2000 AND 2035, true)
        GROUP BY ingest_date"""
    with connect_duckdb(data_dir) as connection:
        assert_rows_equal(result.rows, connection.sql(expected_sql).fetchall())
