"""Skew-resistant per-key operations that stay distributed when a hot key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storkline.storage.scratch import stage

SLICE_ROWS = 10_000
MAX_CUTS = 131_071
COPIES_PER_TASK = 1000
_MAX_TASKS = 20_000
_NUM_SALTS = 256
_NUM_BUCKETS = 4096


def ensure_parallelism(rows: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition rows across all cores, for data that is small but expensive to process.

    Skips the shuffle if `rows`, or its upstream `source` when given, already has more partitions than cores.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if source is None else source).rdd.getNumPartitions()
    return rows.repartition(num_cores) if num_partitions <= num_cores else rows


def task_salt() -> Column:
    """Return a salt shared by all rows of a task. Grouping by it merges the per-task sketches in parallel."""
    return F.pmod(F.spark_partition_id(), _NUM_SALTS).alias("task_group")


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first `n` rows for each key, ranked by `order_by`.

    Spark applies a small limit in each task before the shuffle, so few rows of a hot key are shuffled. A limit
    above the window group limit threshold is first applied within salted partitions of each key.
    """

    def limit_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return (
            df.withColumn("_place", row_number)
            .filter(F.col("_place") <= n)
            .drop("_place")
        )

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows, *key, F.pmod(F.xxhash64(*rows.columns), _NUM_SALTS)
        )
    return limit_per_group(rows, *key)


def may_be_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate on `key` matching the hot keys of `rows` and the few keys that share their hash buckets.

    Rows are counted in a fixed number of buckets, so little data is shuffled or collected. A key that does
    not match has at most the average bucket size plus SLICE_ROWS rows.
    """
    bucket = F.pmod(F.xxhash64(key), _NUM_BUCKETS)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) / _NUM_BUCKETS + SLICE_ROWS
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join rows with a table that has one row per key, typically an aggregate of the same rows.

    Adaptive query execution (AQE) splits a hot key only when both sides come directly from a shuffle, which
    an aggregate does not. Once staged, the summary is broadcast if it is small and skew-joined otherwise.
    """
    return rows.join(stage(summary), key, how)


def join_bulky(
    rows: DataFrame, bulky: DataFrame, key: str, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Inner-join narrow rows with a table that has one large row per key, such as a file's content.

    A hot key is small in both inputs and large only in the output, so AQE cannot detect the skew. The key is
    salted and its large row replicated to as many tasks as the fan-out needs. `rows` should be cheap to reread.
    """
    num_salts = F.ceil(F.count("*") / copies_per_task).alias("_parts")
    hot_keys = rows.groupBy(key).agg(num_salts).filter("_parts > 1")
    if hot_keys.isEmpty():
        return rows.join(bulky, key)

    hot_keys = stage(hot_keys)
    salted_key = [key, "_part"]
    num_tasks = min(hot_keys.agg(F.sum("_parts")).first()[0], _MAX_TASKS)
    salted = rows.join(hot_keys, key).withColumn(
        "_part", F.pmod(F.xxhash64(*rows.columns), "_parts")
    )
    replicated = bulky.join(hot_keys, key).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    left, right = (
        side.drop("_parts").repartition(num_tasks, *salted_key)
        for side in (salted, replicated)
    )
    return (
        rows.join(hot_keys, key, "left_anti")
        .join(bulky, key)
        .unionByName(left.join(right, salted_key).drop("_part"))
    )


def _with_slice_index(rows: DataFrame, max_boundaries: int) -> DataFrame:
    """Add the slice index `_home`: the number of sorted boundaries in `_cuts` that precede the row's `_position`.

    The binary search is unrolled, so it stays in generated code and the array is not copied for every row.
    """
    slice_index = F.col("_home")
    position = F.col("_position")
    rows = rows.withColumn("_home", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        probe = slice_index + 2**bit
        rows = rows.withColumn(
            "_home",
            F.when(F.get("_cuts", probe - 1) < position, probe).otherwise(slice_index),
        )
    return rows


def with_previous(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add `previous`, the lag of `value` within each key, without sending all of a hot key to one task.

    `key` must not be null and `order_by` must be unique within a key. About one in `slice_rows` rows is
    sampled by hash as the upper boundary of a slice of its key. Each boundary row is also copied into the
    next slice as the predecessor of that slice's first row. The result is exact whichever rows are sampled,
    and there are at most MAX_CUTS boundaries, so they can be broadcast.
    """
    row_count = rows.count()
    max_boundaries = min(2 * row_count // slice_rows + 1, MAX_CUTS)
    position = F.struct(*order_by)
    index = F.col("_home")
    boundaries = (
        rows.filter(
            F.pmod(
                F.xxhash64(key, *order_by),
                max(slice_rows, 2 * row_count // max_boundaries),
            )
            == 0
        )
        .select(key, *order_by)
        .limit(max_boundaries)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(position)).alias("_cuts"))
    )
    slices = F.when(
        F.get("_cuts", index) == position, F.array(index, index + 1)
    ).otherwise(F.array(index))
    return (
        _with_slice_index(
            rows.join(F.broadcast(boundaries), key, "left").withColumn(
                "_position", position
            ),
            max_boundaries,
        )
        .select(*rows.columns, F.posexplode(slices).alias("_lent", "_slice"))
        .withColumn(
            "previous",
            F.lag(value).over(Window.partitionBy(key, "_slice").orderBy(*order_by)),
        )
        .filter("_lent = 0")
        .drop("_lent", "_slice")
    )
