"""Binary storage for a tokenized corpus, with random access to individual tokens.

    <store>/tokens-<part>-<attempt>.dac    segments of whole documents, in ascending doc_id order
    <store>/segments/                      Parquet index of each segment's location and token range

A segment consists of "DAC1", a u32 entry count, the (i64 doc_id, u8 no_id, u32 n_tokens) entries, and the token
ids as directly addressable codes. Each task attempt writes its own file, and Spark commits `segments` last,
referencing only files from successful attempts. A lost executor therefore leaves only an orphan file that is never read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storkline.llm.addressable_codes import CodeReader, encode
from storkline.llm.batches import CACHED_SLICE_BYTES, from_bytes, iter_slices
from storkline.llm.corpus import identity, text_or_empty
from storkline.llm.tokenizing import broadcast_encoder
from storkline.storage.filesystem import Location, arrow_location
from storkline.storage.scratch import scratch_scope, stage

_MAGIC = b"DAC1"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_SEGMENT_TEXT_BYTES = 1 << 20
_SEGMENTS_PER_TASK = 64
_LOOKUP_BLOCK_TOKENS = 1 << 18


def _encode_segment(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
) -> bytes:
    entries = np.empty(len(token_counts), _ENTRY_DTYPE)
    entries["doc_id"], entries["no_id"], entries["n_tokens"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        token_counts,
    )
    return (
        _MAGIC
        + len(entries).to_bytes(4, "little")
        + entries.tobytes()
        + encode(token_ids)
    )


class Segment:
    """Reader for the segment at a given byte offset in an open file."""

    def __init__(self, file: pa.NativeFile, offset: int):
        header = file.read_at(8, offset)
        if header[:4] != _MAGIC:
            raise ValueError(f"no segment of token ids at byte {offset}")
        self._file, self._entries_at = file, offset + 8
        self._entries_size = (
            int.from_bytes(header[4:], "little") * _ENTRY_DTYPE.itemsize
        )
        self.codes = CodeReader(
            lambda size, position: file.read_at(
                size, self._entries_at + self._entries_size + position
            )
        )

    def entries(self) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(self._entries_size, self._entries_at), _ENTRY_DTYPE
        )


@contextmanager
def _open_segment(store_uri: str, name: str, offset: int) -> Iterator[Segment]:
    filesystem, store_dir = arrow_location(store_uri)
    with filesystem.open_input_file(f"{store_dir}/{name}") as file:
        yield Segment(file, offset)


@scratch_scope()
def write_token_store(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize `documents`, append `end_id` to each, and write a new store at `path` on a shared filesystem.

    A null or empty text is stored as just `end_id`. All rows are stored, including duplicates. Rows with the same
    doc_id are adjacent and ordered by text hash, and null doc_ids sort last. Empty input produces a store with
    no segments. The texts are shuffled once (range-partitioned by id) and tokenized once.
    """
    spark = documents.sparkSession
    if Location(spark, f"{path}/segments").exists():
        raise FileExistsError(f"{path} holds a token store already")
    uri = Location(spark, path).uri()
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def iter_segments(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int]]:
        for rows in (
            batch[row_slice]
            for row_slice in iter_slices(batch["text"], CACHED_SLICE_BYTES)
        ):
            token_ids, doc_offsets = get_encoder().encode(rows["text"], end_id)
            for row_slice in iter_slices(rows["text"], _SEGMENT_TEXT_BYTES):
                segment_tokens = token_ids[
                    doc_offsets[row_slice.start] : doc_offsets[row_slice.stop]
                ]
                yield _encode_segment(
                    rows["doc_id"][row_slice],
                    segment_tokens,
                    np.diff(doc_offsets)[row_slice],
                ), len(segment_tokens)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id, (filesystem, store_dir) = (
            TaskContext.get().partitionId(),
            arrow_location(uri),
        )
        name = f"tokens-{partition_id:06d}-{uuid4().hex}.dac"
        start = 0
        index_rows = []
        filesystem.create_dir(store_dir)
        with filesystem.open_output_stream(f"{store_dir}/{name}") as file:
            for segment_bytes, n_tokens in chain.from_iterable(
                map(iter_segments, chain([first_batch], batches))
            ):
                index_rows.append(
                    {
                        "part": partition_id,
                        "file": name,
                        "offset": file.tell(),
                        "start": start,
                        "n_tokens": n_tokens,
                    }
                )
                file.write(segment_bytes)
                start += n_tokens
        yield pa.RecordBatch.from_pylist(index_rows)

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    segments = stage(
        documents.select(identity(), text_or_empty())
        .select("identity.doc_id", "identity.text_hash", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "part bigint, file string, offset bigint, start bigint, n_tokens bigint",
        )
    )
    preceding_tokens = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    partition_offsets = (
        segments.groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("part", preceding_tokens.alias("before"))
    )
    segment_index = segments.join(partition_offsets, "part").withColumn(
        "start", F.col("start") + F.col("before")
    )
    segment_index.select("file", "offset", "start", "n_tokens").write.parquet(
        f"{path}/segments"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian u32 bytes)."""
    uri = Location(spark, path).uri()
    segments = spark.read.parquet(f"{path}/segments")

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_segment(uri, row["file"], row["offset"]) as segment:
                entries, token_ids = segment.entries(), segment.codes.read(
                    0, row["n_tokens"]
                )
            doc_offsets = np.concatenate(
                [[0], np.cumsum(entries["n_tokens"], dtype=np.int64)]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=entries["no_id"].copy()
                    ),
                    "start": row["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": from_bytes(token_ids, 4 * doc_offsets, pa.binary()),
                }
            )

    n_partitions = max(
        spark.sparkContext.defaultParallelism, segments.count() // _SEGMENTS_PER_TASK
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return segments.repartition(n_partitions).mapInArrow(read_segments, schema)


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return (`position`, `token_id`) for each distinct `position` within the store's token range.

    Each lookup takes a few reads of at most 64 bytes. Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    uri = Location(spark, path).uri()
    position = F.col("position")
    start = F.col("start")

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = []
            for (name, offset), rows in groupby(
                batch.to_pylist(), itemgetter("file", "offset")
            ):
                with _open_segment(uri, name, offset) as segment:
                    token_ids += [
                        int(segment.codes.read(row["position"] - row["start"])[0])
                        for row in rows
                    ]
            yield pa.record_batch(
                {
                    "position": batch["position"],
                    "token_id": pa.array(token_ids, pa.int64()),
                }
            )

    last_position = start + F.col("n_tokens") - 1
    blocks = F.sequence(
        F.floor(start / _LOOKUP_BLOCK_TOKENS),
        F.floor(last_position / _LOOKUP_BLOCK_TOKENS),
    )
    return (
        positions.select(position.cast("bigint"))
        .distinct()
        .withColumn("block", F.floor(position / _LOOKUP_BLOCK_TOKENS))
        .join(
            spark.read.parquet(f"{path}/segments").withColumn(
                "block", F.explode(blocks)
            ),
            "block",
        )
        .filter(position.between(start, last_position))
        .sortWithinPartitions("position")
        .mapInArrow(read_tokens, "position bigint, token_id bigint")
    )
