from collections import Counter

import numpy as np
import pytest

from storkline.llm.boosting import BoostingParams, fit_forest
from storkline.llm.corpus import sample_labelled_documents
from storkline.llm.quality_rules import (
    drop_low_quality,
    fit_quality_trees,
    score_quality,
)
from tests.llm.support import (
    make_corpus,
    make_label_table,
    make_edge_case_rows,
    collect_passthrough_rows,
    make_prose,
    split_words,
)
from tests.support import assert_rows_equal


def make_corrupted_prose(seed):
    """Generate synthetic, deliberately corrupted prose."""
    return [
        make_prose(seed).replace(" ", " | "),
        make_prose(seed).upper().replace(" ", "!! "),
    ][seed % 2]


def reference_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    fails_rules = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        fails_rules,
    )


def test_falls_back_to_fixed_rules_without_labels(spark):
    five_gram = "a b c d e "
    texts = [
        five_gram * 2 + make_prose(1, 40),
        five_gram * 2 + make_prose(1, 39),
        five_gram,
        five_gram,
        "x " * 6,
        "x " * 5,
    ]
    texts += [
        make_prose(2, 9),
        make_prose(2, 10),
        "a\na\n a\na\r\n \n \n\n\na",
        "#*$%&|<> é 😀",
        make_corrupted_prose(4),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    documents = make_corpus(spark, rows, partitions=1)
    scored_df = score_quality(
        documents, fit_quality_trees(documents, make_label_table(spark, "quality", []))
    )
    expected = [reference_base_metrics(*row) for row in rows]
    assert_rows_equal(
        scored_df, [(*metrics, not metrics[-1], 0.5) for metrics in expected]
    )


def test_trees_reject_unseen_low_quality_documents(spark):
    rows = [
        (n, make_corrupted_prose(n) if n % 3 == 0 else make_prose(n, 20 + n))
        for n in range(300)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (1, 1),
        (None, 0),
        (200, None),
        (9999, 0),
    ]
    documents = make_corpus(spark, rows)
    trees = fit_quality_trees(documents, make_label_table(spark, "quality", labels))
    retained_rows = collect_passthrough_rows(drop_low_quality(documents, trees))
    assert {doc_id for doc_id, _ in retained_rows if doc_id in range(300)} == {
        n for n in range(300) if n % 3
    }
    assert (
        retained_rows.count((1104, make_prose(1104))) == 3
        and (None, make_prose(1101)) in retained_rows
        and (None, None) not in retained_rows
    )


def test_training_sample_respects_limit_with_duplicate_ids(spark):
    documents = make_corpus(spark, [(n % 100, make_prose(n, 3)) for n in range(300)])
    sample = sample_labelled_documents(
        documents,
        make_label_table(spark, "quality", [(n, 1) for n in range(100)]),
        "quality",
        10,
    )
    assert len({row.doc_id for row in sample.collect()}) == sample.count() == 10


@pytest.mark.parametrize("directions", [(1, -1, 0), (0, 0, 0)])
def test_forest_respects_monotonic_constraints(directions):
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (4000, 3))
    target = (
        2 * features[:, 0]
        + np.sin(9 * features[:, 0])
        - 2 * features[:, 1]
        + 4 * features[:, 2] ** 2
        - 1
    )
    forest = fit_forest(
        features[:3000],
        (target > 0)[:3000].astype(int),
        directions,
        BoostingParams(trees=40, depth=4),
    )
    assert (
        (forest.chances(features[3000:]) > 0.5) == (target > 0)[3000:]
    ).mean() > 0.85

    min_deltas = []
    for feature, direction in enumerate((1, -1)):
        feature_grid = np.repeat(features[:50], 100, axis=0)
        feature_grid[:, feature] = np.tile(np.linspace(-1, 1, 100), 50)
        min_deltas.append(
            (direction * np.diff(forest.chances(feature_grid).reshape(50, 100))).min()
        )
    assert (min(min_deltas) >= -1e-12) == any(directions)


def test_empty_corpus_returns_no_rows(spark):
    documents = make_corpus(spark, [])
    assert score_quality(
        documents,
        fit_quality_trees(documents, make_label_table(spark, "quality", [(1, 1)])),
    ).isEmpty()
