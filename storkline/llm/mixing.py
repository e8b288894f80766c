"""Mix sources according to target weights using hash thresholds, without sorting documents.

Each document has a deterministic hash position. A source is repeated for as many full passes as its target allows,
followed by a partial pass up to a threshold position. Thresholds are found using histograms of size by position,
refining only the bucket that contains the boundary. Because positions are fixed, the mix for a smaller budget is a
subset of the mix for a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storkline.llm.corpus import (
    WORD_PATTERN,
    document_id,
    identity,
    row_struct,
    text_or_empty,
)
from storkline.llm.ranks import with_rank
from storkline.storage.scratch import stage

MAX_REPEATS = 3
_POSITION_BITS = 60
_BUCKET_BITS = 10


def _source_join_key() -> Column:
    """Build a non-null join key for `source` that sorts by code point, with null sources last."""
    return F.struct(
        F.col("source").isNull().alias("unknown"), F.col("source").alias("source")
    ).alias("source_key")


def _hash_position(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), identity()), 64 - _POSITION_BITS
    ).alias("position")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines the number of copies of each document for each of the `budgets`."""

    sizes: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    max_repeats: int
    seed: int

    def report(self, budget: float = 1.0) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and sampled size (`taken`) per row."""
        sampled_size = (F.col("copies") * F.col("size")).alias("taken")
        copies_df = self._with_copies(self.sizes, budget)
        return copies_df.select(
            "doc_id",
            "source_key.source",
            "size",
            "source_size",
            "target",
            "copies",
            sampled_size,
        )

    def apply(self, documents: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the mixed corpus with the planned number of copies of each row. Unplanned sources are dropped."""
        keyed_df = documents.select(
            row_struct(), _source_join_key(), _hash_position(self.seed)
        )
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        return (
            self._with_copies(keyed_df, budget).select("row", repeats).select("row.*")
        )

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        copies = F.col("passes") + (F.col("position") < F.col("threshold")).cast("int")
        joined_df = df.join(
            self.thresholds.filter(F.col("budget") == budget), "source_key"
        )
        return joined_df.withColumn("copies", F.least(copies, F.lit(self.max_repeats)))


def cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`), assigning `weights` round-robin to sources in code point order, nulls last."""
    sources_df = with_rank(
        documents.select(_source_join_key()).distinct(), ["source_key"]
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return sources_df.select("source_key.source", weight.alias("weight"))


def _allocate_targets(
    sources_df: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add a `target` size per source, increasing the size per unit weight until no more sources reach their cap."""
    weight = F.col("weight")
    max_size = max_repeats * F.col("source_size")
    size_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = size_per_weight * weight < max_size
        n_uncapped, uncapped_weight, remaining_size = sources_df.agg(
            F.count_if(is_uncapped & (weight > 0)),
            F.sum(F.when(is_uncapped, weight)),
            budget * F.sum("source_size")
            - F.sum(F.when(is_uncapped, 0).otherwise(max_size)),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return sources_df.withColumns(
                {
                    "budget": F.lit(budget),
                    "target": F.least(size_per_weight * weight, max_size),
                }
            )
        size_per_weight = max(size_per_weight, remaining_size / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _compute_thresholds(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """For each source and budget, find the position `threshold` below which the total size is closest to `wanted`."""
    search_df = targets_df.select(
        "source_key", "budget", "wanted", F.lit(0).alias("boundary")
    )
    candidates_df = sizes_df
    bucket_window = Window.partitionBy("source_key", "boundary").orderBy("bucket")
    for shift in range(_POSITION_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket = F.shiftright("position", shift)
        histogram_df = (
            candidates_df.groupBy("source_key", bucket.alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.min("position").alias("low"),
                F.max("position").alias("high"),
            )
            .withColumn("boundary", F.shiftright("bucket", _BUCKET_BITS))
            .withColumn("before", F.sum("size").over(bucket_window) - F.col("size"))
        )
        boundary_df = stage(
            search_df.join(histogram_df, ["source_key", "boundary"])
            .filter("before <= wanted and wanted < before + size")
            .withColumns(
                {
                    "wanted": F.col("wanted") - F.col("before"),
                    "boundary": F.col("bucket"),
                }
            )
        )
        if boundary_df.filter("low < high").isEmpty():
            break
        search_df = boundary_df.select(*search_df.columns)
        candidates_df = sizes_df.withColumn("boundary", bucket).join(
            search_df, ["source_key", "boundary"], "left_semi"
        )
    return boundary_df.select(
        "source_key",
        "budget",
        F.expr("low + int(2 * wanted >= size)").alias("threshold"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = MAX_REPEATS,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget, a fraction of the corpus size, across sources by `weights` (`source`, `weight`).

    `size` is a document's token count and defaults to its word count. Each target is capped at `max_repeats` times
    the source size, and the excess is redistributed to other sources. A source's sampled size is within half a
    document of its target; rows with the same ID and text count as one document here and are sampled together.

    Null is treated as a regular source. Null text has size 0. Sources with no size or weight contribute no rows,
    and duplicate weight entries for a source are summed.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if size is None
        else F.coalesce(size, F.lit(0))
    )
    sizes_df = stage(
        documents.select(
            document_id(),
            _source_join_key(),
            _hash_position(seed),
            size.cast("bigint").alias("size"),
        )
    )
    sources_df = stage(
        sizes_df.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_join_key()).agg(F.sum("weight").alias("weight")),
            "source_key",
            "left",
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    targets_df = (
        reduce(
            DataFrame.union,
            (_allocate_targets(sources_df, budget, max_repeats) for budget in budgets),
        )
        .withColumn("wanted", F.try_mod("target", "source_size"))
        .withColumn(
            "passes",
            F.round(
                F.try_divide(F.col("target") - F.col("wanted"), "source_size")
            ).cast("int"),
        )
    )
    thresholds_df = targets_df.join(
        _compute_thresholds(sizes_df, targets_df), ["source_key", "budget"], "left"
    )
    return MixPlan(
        sizes_df,
        stage(thresholds_df.fillna(0, ["passes", "threshold"])),
        budgets,
        max_repeats,
        seed,
    )
