"""Score toxicity by fuzzy matching against a learned lexicon.

Each word is matched to its nearest term. Weights are learned from the labels per term and edit distance, so a
term that resembles many benign words only counts on an exact match. The weight is then scaled by context:
down if the term is quoted or reported, and up if it is directed at the reader. The model also learns how much
to trust a single match, which can occur by chance in a long text.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storkline.llm.batches import (
    CACHED_SLICE_BYTES,
    WordCache,
    from_bytes,
    hash_windows,
    hash_words,
    apply_text_udf,
    cache_per_worker,
    iter_slices,
    split_words,
    struct_array,
    utf8_bytes,
)
from storkline.llm.corpus import document_id, sample_labelled_documents
from storkline.llm.lexicon import MAX_EDITS, MAX_TERM_LETTERS, LexiconTrie
from storkline.llm.logistic import fit_logistic
from storkline.operators.skew import ensure_parallelism, top_n_per_key
from storkline.storage.scratch import scratch_scope, stage

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 2000

# Context cues for reported speech and direct address, in English, Spanish, French and German.
REPORTING_WORDS = """said says wrote called quote quoted word term slur insult
    dijo llamó palabra insulto dit traité mot insulte sagte nannte wort beleidigung""".split()
SECOND_PERSON_WORDS = (
    "you you're you’re your yourself tú eres usted tu toi vous bist dich dein".split()
)
_OPENING_MARKS = "\"'“‘„«"
_CLOSING_MARKS = "\"'”’“»"
_SEPARATORS = b",.;:!?()[]{}<>|/\\=+"
_EDGE_PUNCTUATION = _OPENING_MARKS + _CLOSING_MARKS + "#*$%&@^_`~-–—…¡¿"
_OPENS, _CLOSES, _REPORTS, _ADDRESSES = 1, 2, 4, 8

# A word joins the lexicon if its label counts are e^10 times more likely for a word with 90% of its occurrences in
# toxic text than for a neutral word. Spelling variants and inflections of such a term only need a ratio of e^3.
_TERM_PURITY = 0.9
_MIN_LOG_LIKELIHOOD = 10.0
_MIN_VARIANT_LOG_LIKELIHOOD = 3.0
# Prior misspelling rates by edit distance (0, 1, 2), applied on top of the observed counts.
_MISSPELT_SHARES = (0.0, 0.1, 0.05)
# Pseudo-count for seed terms, given as a fraction of the toxic documents and a minimum count.
_SEED_SHARE, _SEED_DOCUMENTS = 0.05, 200
# Priors for the intercept and the coefficients of log evidence, log corroboration and log word count.
_PRIOR_COEFFICIENTS = (-3.0, 2.0, 0.0, 0.0)


class ContextParams(NamedTuple):
    """Context window sizes in words, and the weight multiplier for each type of context."""

    quote_window: int = 12
    cue_window: int = 4
    quoted: float = 0.1
    reported: float = 0.3
    addressed: float = 1.5


class ToxicityModel(NamedTuple):
    """The lexicon, its weights per term and edit distance, and the logistic regression coefficients."""

    terms: list[str]
    weights: np.ndarray
    coefficients: list[float]
    context: ContextParams


class _Matches(NamedTuple):
    """Lexicon matches in a batch of texts. Each variant is the flat index of a (term, edit distance) pair."""

    word_counts: np.ndarray
    owners: np.ndarray
    variants: np.ndarray
    factors: np.ndarray


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on whitespace and punctuation, keeping quotation marks."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    spaced = data.tobytes().translate(
        bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
    )
    return split_words(from_bytes(np.frombuffer(spaced, np.uint8), offsets))


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _EDGE_PUNCTUATION))


def _build_word_cache(terms: list[str]) -> WordCache:
    """Build a cache of each word's `variant` (negative if it matches no term) and its context `cues` bitmask."""
    trie = LexiconTrie(terms)

    def annotate_words(words: pa.Array) -> pa.Array:
        normalized = _normalize_words(words)
        # Treat a standalone straight quote as a closing quote that was split from the punctuation before it.
        opens_quote = pc.and_not(
            pc.not_equal(pc.utf8_ltrim(words, _OPENING_MARKS), words),
            pc.is_in(words, pa.array("\"'")),
        )
        cue_masks = {
            _OPENS: opens_quote,
            _CLOSES: pc.not_equal(pc.utf8_rtrim(words, _CLOSING_MARKS), words),
            _REPORTS: pc.is_in(normalized, pa.array(REPORTING_WORDS)),
            _ADDRESSES: pc.is_in(normalized, pa.array(SECOND_PERSON_WORDS)),
        }
        cues = sum(
            cue * mask.to_numpy(zero_copy_only=False) for cue, mask in cue_masks.items()
        )
        term_indices, edits = trie.nearest(normalized)
        return struct_array(
            variant=(term_indices * (MAX_EDITS + 1) + edits).astype(np.int32),
            cues=cues.astype(np.uint8),
        )

    return WordCache(annotate_words)


def _context_factors(
    cues: np.ndarray,
    doc_indices: np.ndarray,
    positions: np.ndarray,
    context: ContextParams,
) -> np.ndarray:
    """Return the weight multiplier for each match position, based on nearby cues in the same document."""

    def distance_to(cue: int, direction: int, min_distance: int = 0) -> np.ndarray:
        """Return the distance in words to the nearest `cue` in `direction`, or infinity if there is none."""
        cue_positions = np.flatnonzero(cues & cue)
        if not len(cue_positions):
            return np.full(len(positions), np.inf)
        insertion_points = np.searchsorted(
            cue_positions,
            positions + direction * min_distance,
            side="left" if direction > 0 else "right",
        )
        nearest = cue_positions[
            np.clip(insertion_points - (direction < 0), 0, len(cue_positions) - 1)
        ]
        distances = direction * (nearest - positions)
        return np.where(
            (distances >= min_distance)
            & (doc_indices[nearest] == doc_indices[positions]),
            distances,
            np.inf,
        )

    open_distance = distance_to(_OPENS, -1)
    close_distance = distance_to(_CLOSES, 1)
    quoted = (np.maximum(open_distance, close_distance) <= context.quote_window) & (
        open_distance < distance_to(_CLOSES, -1, min_distance=1)
    )
    addressed = (
        np.minimum(distance_to(_ADDRESSES, -1), distance_to(_ADDRESSES, 1))
        <= context.cue_window
    )
    reported = distance_to(_REPORTS, -1) <= context.cue_window
    return np.select(
        [quoted, addressed, reported],
        [context.quoted, context.addressed, context.reported],
        1.0,
    )


def _find_matches(
    texts: pa.Array, reader: Callable[[], WordCache], context: ContextParams
) -> _Matches:
    words, doc_indices = _words(texts)
    variants, cues = (column.to_numpy() for column in reader()(words).flatten())
    positions = np.flatnonzero(variants >= 0)
    factors = _context_factors(cues, doc_indices, positions, context)
    return _Matches(
        np.bincount(doc_indices, minlength=len(texts)),
        doc_indices[positions],
        variants[positions],
        factors,
    )


def _compute_evidence(
    matcher: Callable[[pa.Array], _Matches], weights: np.ndarray
) -> Column:
    def aggregate_matches(texts: pa.Array) -> pa.Array:
        matches = matcher(texts)
        sum_per_doc = partial(np.bincount, minlength=len(texts))
        match_weights = weights.ravel()[matches.variants]
        max_evidence = np.zeros(len(texts))
        evidence = sum_per_doc(matches.owners, match_weights * matches.factors).astype(
            float
        )
        np.maximum.at(max_evidence, matches.owners, match_weights * matches.factors)
        return struct_array(
            n_words=matches.word_counts,
            n_matches=sum_per_doc(matches.owners[match_weights > 0]),
            n_misspelt=sum_per_doc(
                matches.owners[
                    (match_weights > 0) & (matches.variants % (MAX_EDITS + 1) > 0)
                ]
            ),
            n_mentioned=sum_per_doc(
                matches.owners[(match_weights > 0) & (matches.factors < 1)]
            ),
            evidence=evidence,
            corroboration=evidence - max_evidence,
        )

    count_fields = (
        "n_words bigint, n_matches bigint, n_misspelt bigint, n_mentioned bigint"
    )
    return apply_text_udf(
        aggregate_matches,
        f"{count_fields}, evidence double, corroboration double",
        CACHED_SLICE_BYTES,
    ).alias("found")


def _predictors() -> list[Column]:
    return [
        F.lit(1.0),
        F.log1p("found.evidence"),
        F.log1p("found.corroboration"),
        F.log1p("found.n_words"),
    ]


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Return the min and max hash of each text's five-word shingles. Near-duplicates usually share at least one."""
    words, doc_indices = split_words(texts)
    hashes, starts = hash_windows(hash_words(words), doc_indices, 5)
    min_hashes = hash_words(texts)
    max_hashes = min_hashes.copy()
    np.minimum.at(min_hashes, doc_indices[starts], hashes)
    np.maximum.at(max_hashes, doc_indices[starts], hashes)
    return struct_array(
        least=min_hashes.view(np.int64), greatest=max_hashes.view(np.int64)
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every rare word in a repeated toxic text look like a toxic term."""
    with_signatures = sample.withColumn(
        "signature",
        apply_text_udf(_minhash_signatures, "least bigint, greatest bigint"),
    )
    for signature in ("signature.least", "signature.greatest"):
        with_signatures = top_n_per_key(
            with_signatures, [signature, "label"], ["doc_id"]
        )
    return with_signatures.drop("signature")


def _count_documents_by_label(
    sample: DataFrame, extract_items: Callable[[pa.Array], tuple], item_type: str
) -> DataFrame:
    """Count `toxic` and `clean` documents per `item`. `extract_items` returns items and their document indices."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], CACHED_SLICE_BYTES)
        ):
            items, doc_indices = extract_items(chunk["text"])
            encoded = items.dictionary_encode()
            pairs = np.sort(
                encoded.indices.to_numpy().astype(np.int64) * len(chunk) + doc_indices
            )
            item_indices, doc_indices = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], len(chunk)
            )
            counts = np.bincount(
                2 * item_indices + chunk["label"].to_numpy()[doc_indices],
                minlength=2 * len(encoded.dictionary),
            )
            yield pa.record_batch(
                {
                    "item": encoded.dictionary,
                    "toxic": counts[1::2],
                    "clean": counts[::2],
                }
            )

    partial_counts = sample.mapInArrow(
        count_partition, f"item {item_type}, toxic bigint, clean bigint"
    )
    return partial_counts.groupBy("item").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _learn_terms(sample: DataFrame, toxic_share: float, max_terms: int) -> list[str]:
    """Return the words most strongly associated with the toxic label. `toxic_share` is the base rate by text length."""

    def extract_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words, doc_indices = _words(texts)
        return _normalize_words(words), doc_indices

    if not 0 < toxic_share < _TERM_PURITY:
        return []
    toxic_log_ratio, clean_log_ratio = np.log(
        [_TERM_PURITY / toxic_share, (1 - _TERM_PURITY) / (1 - toxic_share)]
    ).tolist()
    log_likelihood = toxic_log_ratio * F.col("toxic") + clean_log_ratio * F.col("clean")
    candidates = (
        _count_documents_by_label(sample, extract_normalized_words, "string")
        .filter(
            (log_likelihood >= _MIN_VARIANT_LOG_LIKELIHOOD)
            & F.length("item").between(1, MAX_TERM_LETTERS)
        )
        .orderBy(log_likelihood.desc(), "item")
        .limit(max_terms)
        .select("item", (log_likelihood >= _MIN_LOG_LIKELIHOOD).alias("is_sure"))
        .collect()
    )
    words = pa.array([word for word, _ in candidates], pa.string())
    nearest_confident, _ = LexiconTrie(
        [word for word, is_confident in candidates if is_confident]
    ).nearest(words)
    return words.filter(nearest_confident >= 0).to_pylist()


def _learn_weights(
    sample: DataFrame,
    matcher: Callable[[pa.Array], _Matches],
    is_seed: np.ndarray,
    toxic_rows: int,
    clean_rows: int,
) -> np.ndarray:
    """Return the toxic-to-clean log frequency ratio per term and edit distance, minus a noise margin of 1."""

    def extract_undiscounted_variants(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matches = matcher(texts)
        return (
            pa.array(matches.variants[matches.factors >= 1]),
            matches.owners[matches.factors >= 1],
        )

    toxic_counts, clean_counts = np.zeros((2, len(is_seed), MAX_EDITS + 1))
    for variant, *counts in _count_documents_by_label(
        sample, extract_undiscounted_variants, "int"
    ).collect():
        toxic_counts.flat[variant], clean_counts.flat[variant] = counts
    toxic_counts[is_seed, 0] += max(_SEED_SHARE * toxic_rows, _SEED_DOCUMENTS)
    toxic_counts += toxic_counts[:, :1] * _MISSPELT_SHARES
    return (
        np.log(
            np.maximum(
                toxic_counts
                / (toxic_rows + 1)
                / ((clean_counts + 0.5) / (clean_rows + 1)),
                np.e,
            )
        )
        - 1
    )


@scratch_scope()
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    context: ContextParams = ContextParams(),
) -> ToxicityModel:
    """Fit a model that predicts `labels.toxic`, using at most `max_rows` labelled documents.

    The lexicon consists of `seed_terms` (single words known to be abusive) and up to `max_terms` learned words.
    Without labels, only the seed terms are used. With neither, every text scores about 0.05.
    """
    sample = stage(
        _deduplicate_sample(
            sample_labelled_documents(documents, labels, "toxic", max_rows)
        )
    )
    length = F.octet_length("text").cast("bigint")
    toxic_rows, clean_rows, toxic_share = sample.agg(
        F.count_if(F.col("label") == 1),
        F.count_if(F.col("label") == 0),
        F.try_divide(F.sum(length * F.col("label")), F.sum(length)),
    ).first()
    seeds = list(dict.fromkeys(term.lower() for term in seed_terms))
    terms = list(
        dict.fromkeys(seeds + _learn_terms(sample, toxic_share or 0.0, max_terms))
    )

    matcher = partial(
        _find_matches,
        reader=cache_per_worker(documents.sparkSession, _build_word_cache, terms),
        context=context,
    )
    weights = _learn_weights(
        sample, matcher, np.arange(len(terms)) < len(seeds), toxic_rows, clean_rows
    )
    evidence_df = sample.select("doc_id", "label", _compute_evidence(matcher, weights))
    training = (
        evidence_df.select(
            "doc_id", "label", F.array(*_predictors()).alias("predictors")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    predictors = (
        pc.list_flatten(training["predictors"])
        .to_numpy()
        .reshape(-1, len(_PRIOR_COEFFICIENTS))
    )
    coefficients = fit_logistic(
        predictors, training["label"].to_numpy(), np.array(_PRIOR_COEFFICIENTS)
    )
    return ToxicityModel(terms, weights, coefficients.tolist(), context)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row from its text alone, without a shuffle.

    Returns `doc_id`, `score` (0 to 1), `n_words`, `n_matches`, `n_misspelt` (inexact matches), `n_mentioned`
    (quoted or reported matches), `evidence` (the sum of match weights) and `corroboration` (that sum excluding the
    strongest match). Null and empty texts are scored with zero evidence. Identical texts get identical scores.
    """
    reader = cache_per_worker(documents.sparkSession, _build_word_cache, model.terms)
    evidence = _compute_evidence(
        partial(_find_matches, reader=reader, context=model.context), model.weights
    )
    log_odds = sum(
        coefficient * predictor
        for coefficient, predictor in zip(model.coefficients, _predictors())
    )
    score = (1 / (1 + F.exp(-log_odds))).alias("score")
    return (
        ensure_parallelism(documents)
        .select(document_id(), evidence)
        .select("doc_id", score, "found.*")
    )
