from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storkline.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    shortest_pack_first,
)
from storkline.llm.ranks import with_rank
from storkline.llm.tokenizing import tokenizer_file
from tests.llm.support import make_corpus, make_edge_case_rows, make_prose
from tests.support import assert_rows_equal


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_histogram_packing_matches_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 32:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)

    patterns = shortest_pack_first(histogram, 32)
    assert sorted(used for used, _, count in patterns for _ in range(count)) == sorted(
        pack_sizes
    )
    assert (
        Counter(length for _, lengths, count in patterns for length in lengths * count)
        == histogram
    )
    assert len(patterns) <= 2 * len(histogram)


def test_packs_every_token_exactly_once_with_high_utilization(spark, many_borders):
    rows = (
        make_edge_case_rows()
        + [(n, make_prose(n, n)) for n in range(120)]
        + [(200 + n, make_prose(7, 30)) for n in range(60)]
    )
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    capacity = 256
    pieces = tokenize_into_pieces(
        make_corpus(spark, rows), tokenizer_path, 1, capacity
    ).withColumn("rank", F.lit("mine"))
    packed = pack_pieces(pieces, capacity)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 50256, capacity).collect()
    }

    actual, end_offsets = [], defaultdict(int)
    for piece in packed.orderBy("offset").collect():
        assert (
            piece.offset == end_offsets[piece.sequence_id] and piece["rank"] == "mine"
        )
        end_offsets[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual.append((piece.doc_id, piece.start, piece.doc_tokens, ids.tolist()))

    tokenizer, expected = Tokenizer.from_file(tokenizer_path), []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [
            (doc_id, start, len(ids), ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
    assert_rows_equal(actual, expected)

    assert sorted(sequences) == list(range(len(sequences)))
    plan = shortest_pack_first(Counter(len(ids) for *_, ids in expected), capacity)
    assert (
        len(sequences)
        == sum(pattern.count for pattern in plan)
        < 1.01 * sum(end_offsets.values()) / capacity
    )
    for sequence_id, used in end_offsets.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[used:].tolist()
        assert used <= capacity and padding == [50256] * (
            0 if used.bit_count() == 1 else capacity - used
        )


def test_empty_corpus_returns_no_sequences(spark):
    packed = pack_pieces(
        tokenize_into_pieces(
            make_corpus(spark, []), tokenizer_file("byte_bpe_50k.json"), 1
        )
    )
    assert packed.collect() == assemble_sequences(packed, 0).collect() == []


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql("select 1L doc_id, 0L start, 9L length"), capacity=8)


def test_ranks_are_contiguous_for_key_spanning_partitions(spark, many_borders):
    df = spark.range(300).select(
        "id", F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id") % 7).alias("key")
    )
    ranked = with_rank(df, [F.desc("id")], by="key").collect()
    assert all(
        row["rank"]
        == sum(other.key == row.key and other.id > row.id for other in ranked)
        for row in ranked
    )
    assert len(ranked) == 300
