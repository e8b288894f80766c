"""Tests for the scalable window, join and graph operators against naive implementations."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storkline.operators.components import connected_components
from storkline.operators.fuzzy import fuzzy_join
from storkline.operators.skew import (
    SLICE_ROWS,
    join_bulky,
    may_be_hot_key,
    top_n_per_key,
    with_previous,
)
from tests import by_hand
from tests.support import assert_rows_equal


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which over a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50)
    return spark.range(9000).select(
        "id", key.alias("key"), (F.col("id") * 7919 % 101).alias("day")
    )


@pytest.mark.parametrize("slice_rows", [1, 40, 100_000])
def test_with_previous_matches_window_lag(skewed, slice_rows):
    expected_df = skewed.withColumn(
        "previous", F.lag("id").over(Window.partitionBy("key").orderBy("day", "id"))
    )
    assert_rows_equal(
        with_previous(skewed, "key", ["day", "id"], F.col("id"), slice_rows),
        expected_df.collect(),
    )


@pytest.mark.parametrize("count", [1, 2000])
def test_top_n_per_key_matches_row_number_filter(skewed, count):
    ranked_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("day", "id"))
    )
    expected = [row[:3] for row in ranked_df.collect() if row.place <= count]
    assert_rows_equal(top_n_per_key(skewed, ["key"], ["day", "id"], count), expected)


def test_hot_key_is_detected_with_few_false_positives(spark):
    uniform_df = spark.range(6 * SLICE_ROWS).withColumn("key", F.col("id"))
    assert uniform_df.filter(may_be_hot_key(uniform_df, "key")).isEmpty()

    skewed_df = uniform_df.withColumn(
        "key", F.when(F.col("id") % 5 == 0, -1).otherwise(F.col("id"))
    )
    flagged_keys = {
        row.key for row in skewed_df.filter(may_be_hot_key(skewed_df, "key")).collect()
    }
    assert -1 in flagged_keys and len(flagged_keys) < 50


def test_join_bulky_spreads_hot_key_across_partitions(spark, skewed):
    payload_df = spark.range(40).select(
        F.col("id").alias("key"), F.md5(F.col("id").cast("string")).alias("content")
    )
    joined_df = join_bulky(skewed, payload_df, "key", copies_per_task=200)
    assert_rows_equal(joined_df, skewed.join(payload_df, "key").collect())
    task_counts_df = (
        joined_df.select("key", F.spark_partition_id().alias("task"))
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(row_count for _, row_count in task_counts_df.collect()) < 1000


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_fuzzy_join_returns_all_pairs_within_edit_distance(spark, edits):
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("ab", repeat=length)
    ]
    texts_df = spark.createDataFrame(words, "string").toDF("text").coalesce(1)
    pairs_df = texts_df.withColumn(
        "name", F.explode(F.split(F.lit(" ".join(words)), " "))
    )
    expected_df = pairs_df.withColumn("distance", F.levenshtein("text", "name")).filter(
        F.col("distance") <= edits
    )
    assert_rows_equal(
        fuzzy_join(texts_df, texts_df.toDF("name"), edits), expected_df.collect()
    )


@pytest.fixture
def tiny_batches(spark):
    """Limit tasks to 100 edges at a time to simulate a graph much larger than one Arrow batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_connected_components_handles_chains_stars_self_loops_and_random_edges(
    spark, tiny_batches
):
    rng = Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    edges += [(-1, leaf) for leaf in range(1000, 1500)] + [(7000, 7000), (-1, 1000)]
    edges += [(node, node + 1) for node in range(2000, 3000)]
    rng.shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    members_df = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    expected = by_hand.find_components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        members_df,
        [(sorted(component),) for component in expected if len(component) > 1],
    )
