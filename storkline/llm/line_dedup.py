"""Deduplicate lines across documents. Lines are compared by hash and the results are returned as bitmaps.

Bitmaps are run-length encoded as base-128 varints that alternate between counts of kept and dropped lines.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storkline.llm.batches import group_positions, apply_text_udf, struct_array
from storkline.llm.corpus import identity, row_struct
from storkline.storage.scratch import stage

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
_HASHED_LINES_SCHEMA = (
    "n_lines bigint, lines array<struct<key: binary, position: bigint>>"
)
_DOCUMENT_KEY = ("no_id", "doc_id", "text_hash")


def encode_bitmap(dropped: list[int], n_lines: int) -> bytes:
    """Encode a bitmap for `n_lines` lines, given the sorted positions of the `dropped` lines."""
    runs, offset = [], 0
    for position in dropped:
        if runs and position == offset:
            runs[-1] += 1
        else:
            runs += [position - offset, 1]
        offset = position + 1
    bitmap = bytearray()
    for run_length in (*runs, n_lines - offset):
        while run_length > 0x7F:
            bitmap.append(run_length & 0x7F | 0x80)
            run_length >>= 7
        bitmap.append(run_length)
    return bytes(bitmap)


def kept_line_ranges(bitmap: bytes) -> list[slice]:
    """Decode a bitmap into the ranges of lines to keep."""
    bounds, run_length, shift = [0], 0, 0
    for byte in bitmap:
        run_length = run_length | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            bounds.append(bounds[-1] + run_length)
            run_length = shift = 0
    return list(map(slice, bounds[::2], bounds[1::2]))


def _hash_lines(texts: pa.Array, min_length: int) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(lines).to_numpy().astype(np.int64)
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    hashes = map(
        xxhash.xxh3_128_digest,
        keys.take(eligible).cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    hashed_lines = struct_array(
        key=pa.array(hashes, pa.binary()),
        position=group_positions(line_counts)[1][eligible],
    )
    offsets = np.searchsorted(eligible, lines.offsets.to_numpy()).astype(np.int32)
    return struct_array(
        n_lines=line_counts, lines=pa.ListArray.from_arrays(offsets, hashed_lines)
    )


def _differs_from_previous(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any of `columns`."""
    differences = (
        pc.not_equal(batch[column][1:], batch[column][:-1]).fill_null(False)
        for column in columns
    )
    return np.append(True, reduce(pc.or_, differences).to_numpy(zero_copy_only=False))


def _stream_occurrences(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted occurrences and yield those to drop as `settled`, retaining each key's first document.

    A partition's first and last keys may span adjacent partitions. Their first `min_documents` documents are
    yielded with `settled` false, and any later ones are always duplicates. At most that many documents are buffered.
    """
    buffered, in_first_key = None, True
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        rows = rows.filter(_differs_from_previous(rows, *rows.schema.names))
        is_new_key = _differs_from_previous(rows, "key")
        key_indices = np.cumsum(is_new_key) - 1
        key_starts = np.flatnonzero(is_new_key)
        doc_indices = np.cumsum(
            is_new_key | _differs_from_previous(rows, *_DOCUMENT_KEY)
        )
        doc_ranks = doc_indices - doc_indices[key_starts][key_indices]
        is_duplicate = (doc_ranks > 0) & (
            np.maximum.reduceat(doc_ranks, key_starts) + 1 >= min_documents
        )[key_indices]

        in_last_key = key_indices == key_indices[-1]
        is_pending = (in_last_key | (in_first_key & (key_indices == 0))) & (
            doc_ranks < min_documents
        )
        buffered = rows.filter(is_pending & in_last_key)
        in_first_key = in_first_key and len(key_starts) == 1
        yield rows.append_column("settled", pa.array(~is_pending)).filter(
            np.where(is_pending, ~in_last_key, is_duplicate)
        )
    if buffered is not None:
        yield buffered.append_column("settled", pa.repeat(False, len(buffered)))


def _find_duplicate_lines(hashed_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the occurrences to drop. Range partitioning on the full sort key spreads hot keys across tasks."""
    latest_first = [F.desc_nulls_last("doc_id"), "text_hash"]
    occurrences_df = hashed_df.select("identity.*", F.inline("lines"))
    candidates_df = stage(
        occurrences_df.repartitionByRange("key", *latest_first, "position")
        .sortWithinPartitions("key", *latest_first, "position")
        .mapInArrow(
            partial(_stream_occurrences, min_documents=min_documents),
            occurrences_df.withColumn("settled", F.lit(True)).schema.toNullable(),
        )
    )
    key_window = Window.partitionBy("key")
    boundary_duplicates_df = (
        candidates_df.filter("not settled")
        .withColumn("place", F.dense_rank().over(key_window.orderBy(*latest_first)))
        .withColumn("documents", F.max("place").over(key_window))
        .filter((F.col("place") > 1) & (F.col("documents") >= min_documents))
    )
    return candidates_df.filter("settled").union(
        boundary_duplicates_df.select(*candidates_df.columns)
    )


def _encode_bitmaps(dropped: pa.Array, n_lines: pa.Array) -> pa.Array:
    return pa.array(
        map(encode_bitmap, dropped.to_pylist(), n_lines.to_pylist()), pa.binary()
    )


def build_keep_bitmaps(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return `identity`, `doc_id`, `n_lines`, `n_dropped` and `keep_bitmap` per document, without shuffling text.

    Texts are split on newlines; null or empty text counts as one empty line. A line's key is the line with ASCII
    whitespace trimmed and ASCII letters lowercased. A key of at least `min_length` code points that appears in at
    least `min_documents` documents is kept only in the one with the largest doc_id, including any repeats there.

    Rows with the same ID and text count as one document. Rows that share only an ID are separate documents, with
    ties broken by text hash. Null IDs have the lowest priority. Keys are compared by their 128-bit hashes.
    """
    hashed_lines = apply_text_udf(
        partial(_hash_lines, min_length=min_length), _HASHED_LINES_SCHEMA
    )
    hashed_df = stage(
        documents.select(identity(), hashed_lines.alias("hashed")).select(
            "identity", "hashed.*"
        )
    )
    dropped = _find_duplicate_lines(hashed_df, min_documents).select(
        F.struct(*_DOCUMENT_KEY).alias("identity"), "position"
    )
    return stage(
        hashed_df.select("identity", "n_lines")
        .unionByName(dropped, allowMissingColumns=True)
        .groupBy("identity")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.sort_array(F.collect_set("position")).alias("dropped"),
        )
        .select(
            "identity",
            "identity.doc_id",
            "n_lines",
            F.size("dropped").cast("bigint").alias("n_dropped"),
            F.arrow_udf(_encode_bitmaps, "binary")("dropped", "n_lines").alias(
                "keep_bitmap"
            ),
        )
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: bytes, bitmap: bytes) -> bytes:
        lines = text.split(b"\n")
        return b"\n".join(
            line
            for line_range in kept_line_ranges(bitmap)
            for line in lines[line_range]
        )

    pairs = zip(texts.cast(pa.binary()), bitmaps.to_pylist())
    filtered_texts = [
        apply_bitmap(text.as_py(), bitmap) if text.is_valid else None
        for text, bitmap in pairs
    ]
    return pa.array(filtered_texts, pa.binary()).view(pa.string())


def _with_deduplicated_text(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    filtered_text = F.arrow_udf(_filter_lines, "string")(
        F.when(F.col("n_dropped") > 0, F.col("row.text")), "keep_bitmap"
    )
    joined_df = documents.select(row_struct(), identity()).join(
        bitmaps, "identity", "left"
    )
    return joined_df.withColumn(
        "text", F.coalesce(filtered_text, "row.text", F.lit(""))
    )


def get_deduplicated_texts(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped` and the deduplicated `text` (never null) for every row."""
    deduplicated_df = _with_deduplicated_text(
        documents.select("doc_id", "text"), bitmaps
    )
    return deduplicated_df.select("row.doc_id", "n_lines", "n_dropped", "text")


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of `text` using `bitmaps`. Rows without a bitmap keep all lines, and null text becomes empty."""
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return (
        _with_deduplicated_text(documents, bitmaps).select(updated_row).select("row.*")
    )
