"""Select text similar to a target corpus using importance resampling (based on Xie et al., NeurIPS 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's weight is its
likelihood ratio under the two models. Taking the top k documents by log weight plus Gumbel noise
samples without replacement in proportion to these weights.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.llm.batches import (
    hash_windows,
    hash_words,
    apply_text_udf,
    iter_slices,
    split_words,
    struct_array,
)
from storkline.llm.corpus import document_id, identity, text_or_empty
from storkline.llm.ranks import with_rank
from storkline.operators.skew import ensure_parallelism
from storkline.storage.scratch import stage

BUCKETS = 1 << 14
# Average pseudocount per bucket, used to smooth the target model towards the raw distribution.
_PRIOR_FEATURES = 8
_UNIFORM_BITS = 52


def _hash_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram and bigram."""
    words, doc_indices = split_words(pc.ascii_lower(texts))
    unigram_hashes = hash_words(words)
    bigram_hashes, starts = hash_windows(unigram_hashes, doc_indices, 2)
    high_bits = np.concatenate([unigram_hashes, bigram_hashes]) >> np.uint64(32)
    return high_bits.view(np.int64) * buckets >> 32, np.concatenate(
        [doc_indices, doc_indices[starts]]
    )


def bucket_counts(documents: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count features per hash bucket across all documents. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_slices(batch["text"])
        ):
            counts += np.bincount(_hash_features(texts, buckets)[0], minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    counts_df = ensure_parallelism(documents.select(text_or_empty())).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = counts_df.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), minlength=buckets
    )


def fit_log_ratios(
    raw_df: DataFrame, target_df: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Compute log p(target) - log p(raw) per bucket over both full corpora, or zeros if the target has no words."""
    raw_counts = bucket_counts(raw_df, buckets) + 1
    target_counts = bucket_counts(target_df, buckets)
    raw_probs = raw_counts / raw_counts.sum()
    prior_count = _PRIOR_FEATURES * buckets
    return np.log1p(target_counts / (prior_count * raw_probs)) - np.log1p(
        target_counts.sum() / prior_count
    )


def importance_resample(
    documents: DataFrame, log_ratios: np.ndarray, keep_share: float, seed: int = 0
) -> DataFrame:
    """Sample a `keep_share` fraction of rows, rounded up, without replacement and in proportion to their weights.

    Returns `doc_id`, `n_features`, `log_weight`, `gumbel_key`, the zero-based `rank` by that key, and `kept` for
    every row. A text with no words has log weight 0. The noise is a hash of seed, ID and text, so it is deterministic.
    Duplicate rows tie and get consecutive ranks, so the sample size is always exact.
    """
    if not 0 <= keep_share <= 1:
        raise ValueError("keep_share must lie between 0 and 1")

    def compute_weights(texts: pa.Array) -> pa.Array:
        features, doc_indices = _hash_features(texts, len(log_ratios))
        log_weights = np.bincount(
            doc_indices, log_ratios[features], minlength=len(texts)
        ).astype(float)
        return struct_array(
            n_features=np.bincount(doc_indices, minlength=len(texts)),
            log_weight=log_weights,
        )

    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), identity()), 64 - _UNIFORM_BITS
    )
    gumbel_noise = -F.log(-F.log((random_bits + 0.5) / 2.0**_UNIFORM_BITS))
    weight = apply_text_udf(compute_weights, "n_features bigint, log_weight double")
    scored_df = stage(
        ensure_parallelism(documents)
        .select(document_id(), weight.alias("weight"), gumbel_noise.alias("noise"))
        .select(
            "doc_id",
            "weight.*",
            (F.col("weight.log_weight") + F.col("noise")).alias("gumbel_key"),
        )
    )
    sample_size = math.ceil(round(keep_share * scored_df.count(), 6))
    ranked_df = with_rank(scored_df, [F.desc("gumbel_key"), F.asc_nulls_last("doc_id")])
    return ranked_df.withColumn("kept", F.col("rank") < sample_size)
