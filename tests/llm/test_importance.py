import math

import numpy as np
import pytest

from storkline.llm.importance import bucket_counts, fit_log_ratios, importance_resample
from tests.llm.support import make_corpus, make_edge_case_rows, make_prose, split_words
from tests.support import assert_rows_equal


def test_samples_documents_similar_to_target(spark):
    # Synthetic data in which every other text is deliberately corrupted.
    raw = make_corpus(
        spark,
        [
            (n, make_prose(n).replace("a", "#") if n % 2 else make_prose(n))
            for n in range(400)
        ],
    )
    target = make_corpus(spark, [(n, make_prose(n)) for n in range(1000, 1400)])
    sampled = (
        importance_resample(
            raw, fit_log_ratios(raw, target, buckets=1024), keep_share=0.3
        )
        .filter("kept")
        .collect()
    )
    assert len(sampled) == 120 and all(row.doc_id % 2 == 0 for row in sampled)


def test_sampling_is_proportional_to_weights(spark):
    log_ratios = math.log(3) * bucket_counts(
        make_corpus(spark, [(1, "heavy")]), buckets=4096
    )
    documents = make_corpus(
        spark, [(n, "Heavy" if n % 2 else "light") for n in range(20_000)]
    )
    sampled = (
        importance_resample(documents, log_ratios, keep_share=0.05)
        .filter("kept")
        .collect()
    )
    assert np.mean([row.doc_id % 2 for row in sampled]) == pytest.approx(0.75, abs=0.04)
    assert all(
        row.log_weight == pytest.approx(math.log(3) * (row.doc_id % 2))
        for row in sampled
    )


def test_edge_case_counts_and_ranks_are_independent_of_partitioning(
    spark, many_borders
):
    rows = make_edge_case_rows()
    feature_counts = [
        (doc_id, max(2 * len(split_words(text)) - 1, 0)) for doc_id, text in rows
    ]
    assert bucket_counts(make_corpus(spark, rows)).sum() == sum(
        count for _, count in feature_counts
    )

    log_ratios = fit_log_ratios(make_corpus(spark, rows), make_corpus(spark, []))
    first, second = (
        importance_resample(
            make_corpus(spark, rows, partitions), log_ratios, 0.5
        ).collect()
        for partitions in (1, 4)
    )
    assert_rows_equal(first, second)
    assert_rows_equal(
        [row[:3] for row in first], [(*row, 0.0) for row in feature_counts]
    )
    sorted_rows = sorted(first, key=lambda row: (-row.gumbel_key, row["rank"]))
    assert [(row["rank"], row.kept) for row in sorted_rows] == [
        (rank, rank < len(rows) / 2) for rank in range(len(rows))
    ]


def test_empty_corpus_returns_no_rows(spark):
    documents = make_corpus(spark, [])
    assert (
        importance_resample(
            documents, fit_log_ratios(documents, documents), 0.5
        ).collect()
        == []
    )
