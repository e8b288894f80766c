"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from storkline.llm.batches import WordCache, from_bytes, cache_per_worker, utf8_bytes

_WORDS_PER_CALL = 512
# Used to detect tokenizers whose tokens span whitespace or mark the start of a text.
_PROBE_TEXT = "It's one  of the Café's\n\nbest, in the end.\n\n  x = 12 345;\n\n\tDone!\n\nIt is   ΟΔΟΣ . .\nend "
# Latin, Greek and Cyrillic letters. Unicode normalization never composes these with an adjacent character.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def _word_bounds(
    data: np.ndarray, text_offsets: np.ndarray, split_punctuation: bool
) -> np.ndarray:
    """Return word offsets, splitting between texts and before a space or line feed that follows a visible character.

    Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3, so splits after those characters are skipped.
    A missed split only affects performance.
    With `split_punctuation`, also split between an ASCII letter and a period or comma.
    """
    whitespace_positions = np.flatnonzero((data == 0x20) | (data == 0x0A))
    preceding = [data[np.maximum(whitespace_positions - lag, 0)] for lag in (1, 2, 3)]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_positions] = (
        (preceding[0] > 0x20)
        & (preceding[1] != 0xC2)
        & ((preceding[2] < 0xE1) | (preceding[2] > 0xE3))
    )
    if split_punctuation:
        punctuation_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        preceding_lower = data[np.maximum(punctuation_positions - 1, 0)] | 0x20
        is_boundary[punctuation_positions] = (preceding_lower >= ord("a")) & (
            preceding_lower <= ord("z")
        )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield words[start : start + _WORDS_PER_CALL].to_numpy(
            zero_copy_only=False
        ).tolist()


def _id_lists(ids: list[np.ndarray], counts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum(np.concatenate([[0], *counts]), dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.uint32), *ids])
    )


class _PlainWordEncoder:
    """Fast path that sends alphabetic words, with an optional leading space or line feed, to the tokenizer's model.

    Normalization and pre-tokenization cost more than the model itself and mostly reduce to a per-character mapping,
    which is precomputed from the tokenizer. `applies` is true only if the tokenizer keeps letters together, splits
    them from a period or comma, and has no added token that the fast path or that split could miss.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        letter_map = {
            letter: pieces[0]
            for letter in _LETTERS
            if len(pieces := self._pieces(letter)) == 1
        }
        prefix_map = {
            prefix: pieces[0][:-1]
            for prefix in " \n"
            if len(pieces := self._pieces(f"{prefix}a")) == 1
        }
        self._spelling = str.maketrans(letter_map | prefix_map)
        self.pattern = f"^(?:{'|'.join(prefix_map)})?[{''.join(letter_map)}]+$"

        alphabet = "".join(letter_map)
        words = [
            alphabet + alphabet[::-1],
            *(f"{letter}a{letter * 3}" for letter in letter_map),
        ]
        probe_words = [prefix + word for prefix in ("", *prefix_map) for word in words]
        suffixes = [
            punctuation + rest
            for punctuation in ".,"
            for rest in ("", "a", "1", ".", "'s")
        ]
        self.applies = (
            bool(letter_map)
            and all(
                self._pieces(word) == [word.translate(self._spelling)]
                for word in probe_words
            )
            and all(
                self._pieces(f"a{suffix}") == self._pieces("a") + self._pieces(suffix)
                for suffix in suffixes
            )
            and not any(
                map(self._could_hide, tokenizer.get_added_tokens_decoder().values())
            )
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. All words must match `pattern`."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        counts = []
        for batch in _iter_word_batches(words):
            tokenized = [tokenize(word.translate(self._spelling)) for word in batch]
            ids.append(
                np.array(
                    [token.id for tokens in tokenized for token in tokens], np.uint32
                )
            )
            counts.append(np.fromiter(map(len, tokenized), np.int64))
        return _id_lists(ids, counts)

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    @staticmethod
    def _could_hide(token: AddedToken) -> bool:
        symbols = {
            character
            for character in token.content
            if not (character.isalpha() or character.isspace())
        }
        return token.normalized or not symbols or not symbols.isdisjoint(".,")


class Encoder:
    """Produces the same ids as tokenizing whole texts, without special tokens, padding or truncation.

    Most tokenizers never merge a word with trailing whitespace, so texts are split there and each distinct word
    is encoded once, which is several times faster. Falls back to encoding whole texts if the two approaches
    disagree on a probe text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain = _PlainWordEncoder(self._tokenizer)
        self._memo = WordCache(
            self._encode_by_kind if self._plain.applies else self._encode_each
        )
        probe = pa.array([_PROBE_TEXT])
        self.by_words = np.array_equal(
            self._encode_words(probe)[0], self._encode_texts(probe)[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the n + 1 text offsets."""
        ids, offsets = (
            self._encode_words(texts) if self.by_words else self._encode_texts(texts)
        )
        return np.insert(ids, offsets[1:], end_id).astype(
            "<u4", copy=False
        ), offsets + np.arange(len(offsets))

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._encode_each(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets, self._plain.applies)
        ids = self._memo(from_bytes(data, word_offsets))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_by_kind(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, self._plain.pattern).to_numpy(
            zero_copy_only=False
        )
        ids = pa.concat_arrays(
            [
                self._plain.encode(words.filter(is_plain)),
                self._encode_each(words.filter(~is_plain)),
            ]
        )
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        ids, counts = [], []
        for batch in _iter_word_batches(pieces):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return _id_lists(ids, counts)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return an encoder getter for tasks. The driver reads and broadcasts the file, so executors need no local copy."""
    return cache_per_worker(spark, Encoder, Path(tokenizer_path).read_text("utf-8"))
