"""Near-duplicate detection using SimHash fingerprints and a byte-level inverted index with count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted index from
(position, byte) to fingerprints counts the matching bytes of each pair, and the Hamming distance is computed only
for pairs that reach that threshold.

A single global index would have only 2,048 posting lists, so it is sharded by *anchors*: sets of byte positions
chosen so that every near-duplicate pair matches on at least one set. A shard holds fingerprints that match on an anchor.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storkline.llm.batches import (
    group_positions,
    apply_text_udf,
    split_words,
    utf8_bytes,
)
from storkline.llm.corpus import identity, row_struct
from storkline.operators.components import connected_components, min_component_labels
from storkline.operators.skew import join_summary, ensure_parallelism, top_n_per_key
from storkline.storage.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_SHARD_THRESHOLD = 256
_SEED = 42

_Pairs = tuple[np.ndarray, np.ndarray]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, doc_indices = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(doc_indices, minlength=len(texts))
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    doc_indices, positions = group_positions(shingle_counts)
    shingle_starts = (np.cumsum(word_counts) - word_counts)[doc_indices] + positions

    word_bytes, offsets = utf8_bytes(pc.binary_join_element_wise(words, "", " "))
    spans = map(
        slice,
        offsets[shingle_starts].data,
        (offsets[shingle_starts + shingle_widths[doc_indices]] - 1).data,
    )
    shingles = map(word_bytes.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingle_starts)
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(256 * doc_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text` as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are `shingle_words` consecutive words, ASCII-lowercased and joined by a space. A text with fewer
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    ).alias("fingerprint")


def _byte_masks(n_blocks: int, max_distance: int) -> Column:
    """Build all masks that omit `max_distance` of `n_blocks` byte blocks. Near duplicates match under at least one."""
    blocks = np.array_split(np.arange(8), n_blocks)
    masks = (
        np.isin(np.arange(8), np.concatenate(subset))
        for subset in combinations(blocks, n_blocks - max_distance)
    )
    return F.array(
        *[
            F.lit((255 * mask).astype(np.uint8).view("<i8").item()).cast("bigint")
            for mask in masks
        ]
    )


def _build_shards(
    fingerprints: DataFrame, max_distance: int, hot_shard_threshold: int
) -> DataFrame:
    """Return (`anchor`, `shard`, `fingerprint`) index rows, skipping coarse shards with only one fingerprint.

    Hot shards are split into finer shards whose anchors cover all 8 - d bytes. No pairs are lost, and each finer
    shard holds at most 256^d distinct fingerprints regardless of the number of near duplicates.
    """

    def assign_shards(df: DataFrame, anchors: Column) -> DataFrame:
        exploded = df.select(F.explode(anchors).alias("anchor"), "fingerprint")
        return exploded.select(
            "anchor",
            F.col("fingerprint").bitwiseAND(F.col("anchor")).alias("shard"),
            "fingerprint",
        )

    anchor = F.col("anchor")
    coarse_shards = assign_shards(
        fingerprints, _byte_masks(min(max_distance + 2, 8), max_distance)
    )
    shard_sizes = (
        coarse_shards.groupBy("anchor", "shard")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    fine_anchors = F.filter(
        _byte_masks(8, max_distance), lambda mask: mask.bitwiseAND(anchor) == anchor
    )
    anchors = F.when(F.col("size") > hot_shard_threshold, fine_anchors).otherwise(
        F.array(anchor)
    )
    return assign_shards(
        join_summary(coarse_shards, shard_sizes, ["anchor", "shard"], "inner"), anchors
    )


def _iter_posting_list_pairs(
    row_indices: np.ndarray, list_ids: np.ndarray
) -> Iterator[_Pairs]:
    """Yield all pairs of rows that share a posting list, in batches of bounded size."""
    order = np.argsort(list_ids, kind="stable")
    row_indices = row_indices[order]
    list_ends = np.searchsorted(list_ids[order], list_ids[order], side="right")
    positions, gap = np.arange(len(row_indices)), 1
    while len(positions := positions[positions + gap < list_ends[positions]]):
        yield row_indices[positions], row_indices[positions + gap]
        gap += 1


def _iter_candidate_pairs(
    shard_ids: np.ndarray,
    anchors: np.ndarray,
    fingerprints: np.ndarray,
    min_matches: int,
) -> Iterator[_Pairs]:
    """Yield pairs of rows in the same shard that match in at least `min_matches` byte positions, including the anchor's."""
    byte_values = fingerprints.view(np.uint8).reshape(-1, 8)
    is_anchor_byte = anchors.view(np.uint8).reshape(-1, 8) > 0
    matches_needed = min_matches - is_anchor_byte.sum(axis=1)
    yield from _iter_posting_list_pairs(
        np.flatnonzero(matches_needed == 0), shard_ids[matches_needed == 0]
    )

    row_indices, positions = np.nonzero(~is_anchor_byte & (matches_needed > 0)[:, None])
    list_ids = (8 * shard_ids[row_indices] + positions) * 256 + byte_values[
        row_indices, positions
    ]
    if pair_keys := [
        left * len(fingerprints) + right
        for left, right in _iter_posting_list_pairs(row_indices, list_ids)
    ]:
        pairs, match_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        yield np.divmod(
            pairs[match_counts >= matches_needed[pairs // len(fingerprints)]],
            len(fingerprints),
        )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (anchor, shard, fingerprint) rows so that no shard spans multiple batches."""
    buffered_rows = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.vstack(
            [
                buffered_rows,
                np.column_stack([column.to_numpy() for column in batch.columns]),
            ]
        )
        in_last_shard = (rows[:, :2] == rows[-1, :2]).all(axis=1)
        buffered_rows = rows[in_last_shard]
        yield rows[~in_last_shard]
    yield buffered_rows


def _link_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for rows in filter(len, _rebatch_by_shard(batches)):
        anchors, _, fingerprints = np.ascontiguousarray(rows.T)
        shard_ids = np.cumsum(
            np.append(False, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
        )
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        edges = [np.empty((2, 0), np.int64)]
        for left, right in _iter_candidate_pairs(
            shard_ids, anchors, fingerprints, 8 - max_distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            edges.append(node_indices[np.stack([left[is_match], right[is_match]])])
        roots = nodes[min_component_labels(*np.hstack(edges), len(nodes))]
        yield pa.record_batch(
            {"fingerprint": nodes[roots != nodes], "root": roots[roots != nodes]}
        )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_shard_threshold: int = HOT_SHARD_THRESHOLD,
) -> DataFrame:
    """Given distinct fingerprints, return (`fingerprint`, `component`) for those within `max_distance` of another.

    Each task emits only a spanning forest of the pairs it verifies. `hot_shard_threshold` does not affect the result.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("a shared byte is guaranteed only for 0 to 7 differing bits")
    edges = (
        _build_shards(fingerprints, max_distance, hot_shard_threshold)
        .repartition("anchor", "shard")
        .distinct()
        .sortWithinPartitions("shard", "anchor")
        .mapInArrow(
            partial(_link_shards, max_distance=max_distance),
            "fingerprint bigint, root bigint",
        )
    )
    return connected_components(edges).toDF("fingerprint", "component")


def _cluster_documents(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    hot_shard_threshold: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each distinct fingerprint's `component`, and each component's representative."""
    doc_fingerprints = stage(
        ensure_parallelism(documents).select(identity(), fingerprint(shingle_words))
    )
    distinct = stage(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    joined = distinct.join(
        fingerprint_components(distinct, max_distance, hot_shard_threshold),
        "fingerprint",
        "left",
    )
    components = stage(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    return (
        doc_fingerprints,
        components.drop("first"),
        components.groupBy("component").agg(F.min("first").alias("first")),
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    hot_shard_threshold: int = HOT_SHARD_THRESHOLD,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest doc_id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Texts without words are not
    special-cased, so they form one group. `component_id` is null only if every doc_id in the group is null.
    """
    doc_fingerprints, components, representatives = _cluster_documents(
        documents, shingle_words, max_distance, hot_shard_threshold
    )
    clustered = join_summary(
        doc_fingerprints,
        join_summary(components, representatives, "component"),
        "fingerprint",
    )
    return clustered.select(
        "identity.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    hot_shard_threshold: int = HOT_SHARD_THRESHOLD,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the smallest doc_id, with ties broken by the smallest text hash."""
    _, _, representatives = _cluster_documents(
        documents, shingle_words, max_distance, hot_shard_threshold
    )
    unique_rows = top_n_per_key(
        documents.select(row_struct(), identity()), ["identity"], ["identity"]
    )
    return unique_rows.join(
        representatives.select(F.col("first").alias("identity")),
        "identity",
        "left_semi",
    ).select("row.*")
