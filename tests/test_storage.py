"""Tests for transactional tables and scratch space."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from storkline.errors import MissingInput
from storkline.operators.skew import top_n_per_key
from storkline.storage.commits import COMMITS_PER_PAGE
from storkline.storage.filesystem import Location
from storkline.storage.merge import merge
from storkline.storage.scratch import scratch_folder, scratch_scope
from storkline.storage.table import Table
from tests.support import Stopped, assert_rows_equal


def rows(spark, *values):
    return spark.createDataFrame(values, "day int, sender string, value int").coalesce(
        1
    )


def test_publish_overwrites_only_target_units_and_can_clear_one(spark, tmp_path):
    table = Table(spark, str(tmp_path), "day", ["sender"])
    table.publish(rows(spark, (1, "a", 1), (1, "b", 1), (1, "c", 1), (2, "a", 1)))
    snapshot_df = table.read()
    table.publish(
        rows(spark, (1, "a", 2), (1, "a", 3)),
        units=rows(spark, (1, "a", 0), (1, "c", 0)).drop("value"),
    )

    reopened = Table.open(spark, str(tmp_path))
    assert_rows_equal(
        reopened.read(), [(1, "a", 2), (1, "a", 3), (1, "b", 1), (2, "a", 1)]
    )
    assert_rows_equal(
        reopened.log([1]).select("sender", "row_count"), [("a", 2), ("b", 1), ("c", 0)]
    )
    assert {row.value for row in snapshot_df.collect()} == {1}


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_uncommitted_writes_are_not_visible(
    spark, tmp_path, stop_before_commit, partition_by
):
    table = Table(spark, str(tmp_path), partition_by)
    table.write(rows(spark, (1, "a", 0)))
    with pytest.raises(MissingInput):
        table.read()

    table.publish(rows(spark, (1, "a", 1)))
    stop_before_commit(tmp_path)
    with pytest.raises(Stopped):
        table.publish(rows(spark, (1, "a", 2)))
    assert_rows_equal(table.read(), [(1, "a", 1)])
    assert len(table.unused_folders()) == 2


def test_concurrent_writes_can_have_different_schemas(spark, tmp_path):
    table = Table(spark, str(tmp_path), "day")
    pending_write = table.write(rows(spark, (1, "a", 1)).drop("value"))
    table.publish(rows(spark, (2, "a", 2)))
    table.commit(pending_write)
    assert_rows_equal(table.read(), [(1, "a", None), (2, "a", 2)])
    with pytest.raises(ValueError, match="another layout"):
        Table(spark, str(tmp_path)).publish(rows(spark, (3, "a", 3)))


def test_compaction_rewrites_fragmented_partitions_without_changing_rows(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), "day", ["sender"])
    table.publish(rows(spark, (1, "a", 1), (1, "b", 1), (2, "a", 1)))
    table.publish(rows(spark, (1, "a", 2), (3, "a", 2)), notes={"batch_id": 7})
    table.compact()

    assert_rows_equal(
        table.read(), [(1, "a", 2), (1, "b", 1), (2, "a", 1), (3, "a", 2)]
    )
    assert table.notes() == {"batch_id": 7}
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "day=1",
        "day=1",
    ]
    assert len({Path(file).parent for file in table.log().inputFiles()}) == 1

    table.publish(rows(spark, (1, "b", 3), (2, "a", 3)))
    assert_rows_equal(table.read([1, 2]), [(1, "a", 2), (1, "b", 3), (2, "a", 3)])


def test_merge_writes_only_incoming_keys_and_compaction_skips_large_base_run(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), key=["sender"])
    unchanged_rows = [(2, f"b{n}", 5) for n in range(20)]
    for batch in (
        [(1, "a", 5), *unchanged_rows],
        [(3, "a", 4), (3, "a", 6), (3, "c", 5)],
        [(4, "c", 1)],
    ):
        merge(
            table,
            rows(spark, *batch),
            lambda df: top_n_per_key(df, ["sender"], ["value"]),
            {"batch_id": 7},
        )
    base_run, *delta_runs = table.commits.marker()["runs"]
    assert [table.read_runs([run]).count() for run in delta_runs] == [2, 1]
    assert_rows_equal(
        Table.open(spark, str(tmp_path)).read(),
        [(3, "a", 4), (4, "c", 1), *unchanged_rows],
    )

    table.compact()
    assert_rows_equal(table.read(), [(3, "a", 4), (4, "c", 1), *unchanged_rows])
    assert table.commits.marker()["runs"][:-1] == [base_run] and table.notes() == {
        "batch_id": 7
    }
    assert [Path(folder).name for folder in table.unused_folders()] == [
        f"commit_id={run}" for run in delta_runs
    ]


def test_listing_cost_of_merges_and_compacted_logs_is_bounded_for_long_history(
    spark, tmp_path, monkeypatch
):
    def pad_commit_log(table):
        """Write synthetic markers for about 5,000 no-op commits."""
        head = table.commits.marker()
        for version in range(2, 5000):
            (
                page_dir := Path(
                    table.commits.path, f"page-{version // COMMITS_PER_PAGE}"
                )
            ).mkdir(exist_ok=True)
            (page_dir / f"{version:08d}-x.json").write_text(
                json.dumps(head | {"id": f"{version:08d}-x"})
            )

    keyed = Table(spark, f"{tmp_path}/keyed", key=["sender"])
    partitioned = Table(spark, f"{tmp_path}/dated", "day")
    merge(keyed, rows(spark, (1, "a", 1)), lambda df: df)
    partitioned.publish(rows(spark, (1, "a", 1)))
    log_df = partitioned.log()
    metadata = {
        name: partitioned.commits.marker()[name]
        for name in ("layout", "schema", "notes")
    }
    for table in (keyed, partitioned):
        pad_commit_log(table)
    partitioned.commits.append(
        partitioned.commits.new_id(), log_df, partitioned.unit, metadata, whole=True
    )

    listings, list_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda folder: listings.append(list_names(folder)) or listings[-1],
    )
    merge(keyed, rows(spark, (2, "b", 2)), lambda df: df)
    assert len(listings) == 2
    assert_rows_equal(partitioned.read(), [(1, "a", 1)])
    assert len(listings) <= 6 and max(map(len, listings)) <= COMMITS_PER_PAGE
    assert keyed.commits.last_id().startswith("00005000-") and keyed.read().count() == 2


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dir = scratch_folder(spark)
        assert Location(spark, scoped_dir).exists()
    assert (
        Location(spark, outer_dir).exists() and not Location(spark, scoped_dir).exists()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
