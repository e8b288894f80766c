import io
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Regex, Tokenizer, pre_tokenizers

from storkline.llm import batches
from storkline.llm.addressable_codes import CodeReader, optimal_chunk_widths, encode
from storkline.llm.token_store import read_token_store, lookup_tokens, write_token_store
from storkline.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.support import make_corpus, id_order, make_edge_case_rows, make_prose
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *" \n\t\ra'sÉ1. \x85   　́Σ😀\x1c",
    "  ",
    "'ll",
    "<|endoftext|>",
    "\n\n",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 2000)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_words

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=2)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_matches_tokenizer()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.by_words
    assert encoder.encode(pa.array(["a\nb c"]), 1)[0].tolist() == tokenizer.encode(
        "a\nb c"
    ).ids + [1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_alphabetic_words_bypass_tokenizer_pipeline(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str())
    text = "Storks nest, storks nest. Cigüeña ΠΕΛΑΡΓΟΣ аист 42nd"
    encoder._tokenizer = tokenizer_spy = Mock(wraps=tokenizer)
    assert encoder.encode(pa.array([text]), 2)[0].tolist() == tokenizer.encode(
        text
    ).ids + [2]
    assert [
        word for call in tokenizer_spy.encode.call_args_list for word in call.args[0]
    ] == [" 42nd"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_letters_and_symbols_match_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [
        "_ __ a_\n_b, A_Z._ _. it's_,x.'s end\n".replace("_", chr(code_point))
        for code_point in range(0x600)
    ]
    ids, offsets = Encoder(tokenizer.to_str()).encode(pa.array(texts), 2)
    expected = [tokenizer.encode(text).ids + [2] for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.mark.parametrize(
    ("added", "split_at"),
    [("tork", None), ("e.g", None), (None, r"\s|(?=[A-Z.,])"), (None, r"\s")],
)
def test_encoder_matches_tokenizer_with_added_tokens_or_custom_splits(added, split_at):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    text = "storks, e.g. whiteStork nest."
    if added:
        tokenizer.add_tokens([AddedToken(added, normalized=False)])
    else:
        tokenizer.normalizer, tokenizer.pre_tokenizer = None, pre_tokenizers.Split(
            Regex(split_at), "removed"
        )
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_words
    assert encoder.encode(pa.array([text]), 2)[0].tolist() == tokenizer.encode(
        text
    ).ids + [2]


@given(
    st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**32 - 1)), max_size=60),
    st.integers(1, 30),
    st.data(),
)
def test_addressable_codes_round_trip_any_range(values, repeats, data):
    ids = np.array(values * repeats, np.uint32)
    encoded = encode(ids)
    start = data.draw(st.integers(0, len(ids)))
    count = data.draw(st.integers(0, len(ids) - start))
    assert np.array_equal(
        CodeReader(lambda size, offset: encoded[offset : offset + size]).read(
            start, count
        ),
        ids[start : start + count],
    )


def test_addressable_codes_compress_and_random_access_reads_few_bytes():
    ids = np.minimum(np.random.default_rng(1).zipf(1.2, 200_000), 49_000).astype(
        np.uint32
    )
    encoded, bytes_read = encode(ids), io.BytesIO()
    assert (
        len(optimal_chunk_widths(ids)) > 1
        and len(encoded) < 2 / 3 * ids.astype(np.uint16).nbytes
    )

    def read_at(size, offset):
        bytes_read.write(encoded[offset : offset + size])
        return encoded[offset : offset + size]

    position = int(np.flatnonzero(ids == 49_000)[-1])
    assert CodeReader(read_at).read(position).tolist() == [49_000]
    assert bytes_read.tell() < 100 * len(optimal_chunk_widths(ids))


def test_store_contains_all_rows_in_doc_id_order(spark, tmp_path, many_borders):
    rows = make_edge_case_rows() + [
        (doc_id, make_prose(doc_id)) for doc_id in range(60, 0, -1)
    ]
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    path = str(tmp_path / "my store")
    write_token_store(make_corpus(spark, rows), path, tokenizer_path, end_id=2)
    # Simulate an orphaned file from a task whose executor was lost.
    Path(path, "tokens-000000-lost.dac").write_bytes(b"DAC1 cut off")

    stored = read_token_store(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert_rows_equal(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored],
        [
            (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
            for doc_id, text in rows
        ],
    )
    assert [row.doc_id for row in stored] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]

    stream = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    valid_positions = {
        *(row.start for row in stored),
        *range(0, len(stream), 9973),
        len(stream) - 1,
    }
    positions_df = spark.createDataFrame(
        pa.table({"position": [*valid_positions, 0, -1, None, len(stream)]})
    )
    assert_rows_equal(
        lookup_tokens(positions_df, path),
        [(position, int(stream[position])) for position in valid_positions],
    )
    with pytest.raises(FileExistsError):
        write_token_store(make_corpus(spark, rows), path, tokenizer_path, end_id=2)


def test_empty_corpus_writes_empty_store(spark, tmp_path):
    write_token_store(
        make_corpus(spark, []),
        str(tmp_path),
        tokenizer_file("word_bpe_49k.json"),
        end_id=2,
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
