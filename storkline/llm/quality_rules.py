"""Quality filtering with two heuristic rules, followed by gradient-boosted trees on document-level text statistics."""

import string
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from storkline.llm.batches import (
    hash_windows,
    apply_text_udf,
    split_words,
    struct_array,
    utf8_bytes,
)
from storkline.llm.boosting import BoostingParams, Forest, fit_forest
from storkline.llm.corpus import (
    WHITE_SPACE,
    document_id,
    sample_labelled_documents,
    row_struct,
)
from storkline.operators.skew import ensure_parallelism

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
MAX_TRAINING_ROWS = 20_000

# Model features as (numerator, denominator, monotonic constraint). A higher ratio can only lower the score
# under constraint -1 and only raise it under 1; 0 is unconstrained.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_stutters", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_letters", "word_chars", 1),
    ("n_digits", "word_chars", 0),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

# Characters are counted by their first UTF-8 byte. Every non-ASCII character counts as a letter.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_CHARACTER_CLASSES = {
    "word_chars": bytes(byte for byte in range(0x80) if chr(byte) not in WHITE_SPACE)
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_digits": string.digits.encode(),
}
_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_QUALITY_RESULT_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _REPORTED_COUNTS)
    + ", base_failed boolean, kept boolean, score double"
)


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    for histogram, (start, stop) in zip(histograms, pairwise(offsets.tolist())):
        histogram += np.bincount(data[start:stop], minlength=256)
    return {
        name: histograms[:, list(class_bytes)].sum(axis=1)
        for name, class_bytes in _CHARACTER_CLASSES.items()
    }


def _keys_within_text(values: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Encode each (document index, value) pair as a collision-free uint64 key."""
    return (doc_indices << 32 | values.dictionary_encode().indices.to_numpy()).view(
        np.uint64
    )


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    doc_indices = pc.list_parent_indices(lines).to_numpy()[is_non_blank]
    _, first_indices = np.unique(
        _keys_within_text(lines.flatten().filter(is_non_blank), doc_indices),
        return_index=True,
    )
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    n_distinct = np.bincount(doc_indices[first_indices], minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _in_repeated_window(keys: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within a document. Candidates are found by hash, then compared exactly."""
    hashes, starts = hash_windows(keys, doc_indices, WINDOW_WORDS)
    sorted_hashes = np.sort(hashes)
    is_candidate = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    ).to_numpy(zero_copy_only=False)
    windows = starts[is_candidate, None] + np.arange(WINDOW_WORDS)
    ngrams = pa.Array.from_buffers(
        pa.binary(8 * WINDOW_WORDS), len(windows), [None, pa.py_buffer(keys[windows])]
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[windows[np.bincount(ngram_ids)[ngram_ids] > 1]] = True
    return is_repeated


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, doc_indices = split_words(texts)
    keys = _keys_within_text(words, doc_indices)
    count_per_doc = partial(np.bincount, minlength=len(texts))
    return {
        "n_words": count_per_doc(doc_indices),
        "n_stutters": count_per_doc(doc_indices[1:][keys[1:] == keys[:-1]]),
        "n_repeat_words": count_per_doc(
            doc_indices[_in_repeated_window(keys, doc_indices)]
        ),
    }


def _compute_text_statistics(
    texts: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the per-text counts keyed by name, and the FEATURES matrix with one row per text."""
    counts = _character_counts(texts) | _line_counts(texts) | _word_counts(texts)
    return counts, np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(_compute_text_statistics(texts)[1].tolist(), pa.list_(pa.float64()))


def fit_quality_trees(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a classifier for `labels.quality` (1 = good) on the text statistics of up to `max_rows` labelled documents.

    With no labelled documents, the model scores every text 0.5, so only the heuristic rules take effect.
    """
    features = apply_text_udf(_feature_lists, "array<double>").alias("features")
    sample = sample_labelled_documents(documents, labels, "quality", max_rows).select(
        "doc_id", "label", features
    )
    training_data = sample.toArrow().sort_by("doc_id")
    feature_matrix = (
        pc.list_flatten(training_data["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_forest(
        feature_matrix,
        training_data["label"].to_numpy(),
        [constraint for *_, constraint in FEATURES],
        params,
    )


def _quality_result(model: Forest, min_score: float) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        counts, features = _compute_text_statistics(texts)
        n_words = counts["n_words"]
        scores = model.chances(features)
        fails_rules = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        reported_counts = {name: counts[name] for name in _REPORTED_COUNTS}
        return struct_array(
            **reported_counts,
            base_failed=fails_rules,
            kept=~fails_rules & (scores >= min_score),
            score=scores,
        )

    return apply_text_udf(score_batch, _QUALITY_RESULT_SCHEMA).alias("verdict")


def score_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Score the quality of each row using only its text, which requires no shuffle.

    Returns `doc_id`, `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines
    that duplicate an earlier line), `n_repeat_words` (words in 5-grams that occur more than once), `base_failed`
    (fewer than 10 words, or more than 20% of them repeated), the model's `score`, and `kept`. A null, empty or
    blank text has all counts 0 and fails. The `min_score` threshold is inclusive.
    """
    return (
        ensure_parallelism(documents)
        .select(document_id(), _quality_result(model, min_score))
        .select("doc_id", "verdict.*")
    )


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`."""
    return (
        ensure_parallelism(documents)
        .select(row_struct(), _quality_result(model, min_score))
        .filter("verdict.kept")
        .select("row.*")
    )
