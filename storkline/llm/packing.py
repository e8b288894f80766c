"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

    assemble_sequences(pack_pieces(tokenize_into_pieces(documents, tokenizer_path, end_id)), pad_id)

The packing plan is computed from the histogram of piece lengths, so its cost is independent of corpus size.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.llm.batches import (
    CACHED_SLICE_BYTES,
    from_bytes,
    group_positions,
    iter_slices,
)
from storkline.llm.corpus import document_id, row_struct, text_or_empty
from storkline.llm.ranks import with_rank
from storkline.llm.tokenizing import broadcast_encoder
from storkline.operators.skew import join_summary, ensure_parallelism
from storkline.storage.scratch import stage

SEQUENCE_TOKENS = 2048
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "repeats",
)


class PackingPattern(NamedTuple):
    """A layout shared by `count` sequences, each holding pieces of the given `lengths` that total `used` tokens."""

    used: int
    lengths: tuple[int, ...]
    count: int


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the result every `capacity` tokens.

    Returns `doc_id`, `start` (the piece's token offset within the document), `length`, `doc_tokens` and `ids`
    (little-endian u32 bytes). A null or empty text produces one piece containing only `end_id`. Duplicate rows
    produce duplicate pieces, and null doc_ids are preserved.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], CACHED_SLICE_BYTES)
        ):
            token_ids, doc_offsets = get_encoder().encode(rows["text"], end_id)
            doc_tokens = np.diff(doc_offsets)
            doc_indices, piece_indices = group_positions(
                (doc_tokens + capacity - 1) // capacity
            )
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": from_bytes(token_ids, 4 * piece_offsets, pa.binary()),
                }
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return ensure_parallelism(
        documents.select(document_id(), text_or_empty())
    ).mapInArrow(tokenize_partition, schema)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Compute the packing patterns for a histogram that maps piece length to piece count.

    Lengths are processed in descending order and assigned to the packs with the most free space, updating all
    packs of a pattern in one step. If no pack has room, new packs are created and filled with as many pieces of
    that length as fit. Each length adds at most two patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.count)
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.used + length, (*shortest.lengths, length), n_assigned
                ),
            )
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        n_full_packs, remainder = divmod(remaining, capacity // length)
        for n_pieces, n_packs in ((capacity // length, n_full_packs), (remainder, 1)):
            if n_pieces and n_packs:
                heapq.heappush(
                    patterns,
                    PackingPattern(n_pieces * length, (length,) * n_pieces, n_packs),
                )
    return sorted(patterns, reverse=True)


def _build_slots(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each (pattern, length) pair."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            repeats = len(list(run))
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeats * pattern.count
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    first_sequence,
                    offset,
                    repeats,
                )
            )
            offset += repeats * length
        first_sequence += pattern.count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _assign_slots(piece_lengths: DataFrame, capacity: int) -> DataFrame:
    """Assign each `piece` a `sequence_id` and `offset` by ranking pieces of the same `length` on the `turn` sort key."""
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    rank = F.col("rank")
    histogram = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = piece_lengths.sparkSession.createDataFrame(
        _build_slots(shortest_pack_first(histogram, capacity))
    )
    return (
        with_rank(piece_lengths, ["turn"], by="length")
        .join(F.broadcast(slots), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Set `sequence_id` (dense from 0) and `offset` (contiguous from 0) on pieces with `doc_id`, `start` and `length`.

    Other columns, such as the token ids, are passed through. They are excluded from the ranking, so they are
    written once and shuffled at most once. Pieces of the same length are assigned in hash order to mix the corpus.
    Duplicate rows each get their own slot, and a length outside 1 to `capacity` raises ValueError. The broadcast
    plan has at most 2 * capacity patterns, each with at most sqrt(2 * capacity) distinct lengths.
    """
    piece_id = F.monotonically_increasing_id().alias("piece")
    sort_key = F.xxhash64("doc_id", "start").alias("turn")
    staged = stage(
        pieces.select(row_struct(), piece_id, F.col("length").cast("bigint"), sort_key)
    )
    assigned = join_summary(
        staged.select("piece", "row"),
        _assign_slots(staged.drop("row"), capacity),
        "piece",
        "inner",
    )
    row_with_slot = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return assigned.select(row_with_slot.alias("row")).select("row.*")


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens` (excluding padding), piece `offsets` and `ids`.

    `ids` holds little-endian u32 bytes, padded to `capacity` tokens unless the token count is a power of two.
    """
    n_tokens = F.col("n_tokens")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            F.rpad(
                token_ids,
                (4 * padded_length).cast("int"),
                F.lit(pad_id.to_bytes(4, "little")),
            ).alias("ids"),
        )
    )
