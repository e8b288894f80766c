"""Exact deduplication that avoids shuffling heavy hitters (the most duplicated texts). Uses only Spark built-ins.

Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank texts all match.
Each group keeps the row with the most code points, breaking ties by smallest doc_id, nulls last.
If rows tie on both, exactly one is kept.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storkline.llm.corpus import WHITE_SPACE, identity, row_struct, text_or_empty
from storkline.operators.skew import task_salt, top_n_per_key
from storkline.storage.scratch import stage

SKETCH_COUNTERS = 4096
HEAVY_HITTER_THRESHOLD = 16


def text_digest() -> Column:
    """Return the hex SHA-256 digest of the text with ASCII whitespace removed."""
    stripped_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, text_or_empty()
    )
    return F.sha2(stripped_text, 256).alias("text_sha256")


def _precedence(*tie_breakers: Column) -> Column:
    return F.struct(
        (-F.length(text_or_empty())).alias("shortness"), identity(), *tie_breakers
    ).alias("precedence")


def find_frequent_digests(
    digests: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Return up to `counters` `text_sha256` values, including all with relative frequency above 6 / `counters`.

    Each task builds a Misra-Gries sketch through Spark's `approx_top_k`. Only the sketches are
    shuffled: they are merged per group of tasks, and the counts are then summed across groups.
    """
    sketch = F.call_function(
        "approx_top_k", F.col("text_sha256"), F.lit(counters), F.lit(counters)
    )
    return (
        digests.groupBy(task_salt())
        .agg(sketch.alias("summary"))
        .select(F.inline("summary").alias("text_sha256", "counter"))
        .groupBy("text_sha256")
        .agg(F.sum("counter").alias("counter"))
        .filter("counter > 1")
        .orderBy(F.desc("counter"), "text_sha256")
        .limit(counters)
        .select("text_sha256")
    )


def _resolve_heavy_hitters(
    digests: DataFrame, counters: int, heavy_copies: int
) -> DataFrame:
    """Return the exact count and canonical row for each frequent digest with at least `heavy_copies` rows."""
    heavy_hitters = (
        digests.join(
            F.broadcast(stage(find_frequent_digests(digests, counters))), "text_sha256"
        )
        .groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), F.min("precedence").alias("winner"))
        .filter(F.col("group_size") >= heavy_copies)
    )
    return F.broadcast(stage(heavy_hitters))


def find_exact_duplicates(
    documents: DataFrame,
    counters: int = SKETCH_COUNTERS,
    heavy_copies: int = HEAVY_HITTER_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the canonical row's id), `group_size`, `kept` and `text_sha256` for every row.

    Heavy hitters are resolved by a broadcast join against at most `counters` digests. The remaining rows are
    shuffled by digest. Scale `counters` with the number of shuffle partitions so that no remaining group is
    larger than a typical partition. Neither `counters` nor `heavy_copies` affects the result.
    """
    digests = stage(
        documents.select(
            text_digest(), _precedence(F.monotonically_increasing_id().alias("number"))
        )
    )
    joined = digests.join(
        _resolve_heavy_hitters(digests, counters, heavy_copies), "text_sha256", "left"
    )
    digest_window = Window.partitionBy("text_sha256")
    long_tail = joined.filter("winner is null").withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": F.min("precedence").over(digest_window),
        }
    )
    return long_tail.unionByName(joined.filter("winner is not null")).select(
        "precedence.identity.doc_id",
        F.col("winner.identity.doc_id").alias("keep_id"),
        "group_size",
        (F.col("precedence") == F.col("winner")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    counters: int = SKETCH_COUNTERS,
    heavy_copies: int = HEAVY_HITTER_THRESHOLD,
) -> DataFrame:
    """Return the deduplicated documents. Duplicates of heavy hitters are dropped before any text is shuffled."""
    heavy_hitters = _resolve_heavy_hitters(
        stage(documents.select(text_digest(), _precedence())), counters, heavy_copies
    )
    candidates = (
        documents.select(row_struct(), text_digest(), _precedence())
        .join(heavy_hitters, "text_sha256", "left")
        .filter("winner is null or winner = precedence")
    )
    return top_n_per_key(candidates, ["text_sha256"], ["precedence"]).select("row.*")
