from collections import Counter

import pytest

from storkline.llm.mixing import cyclic_weights, plan_mix
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    collect_passthrough_rows,
    split_words,
)
from tests.support import assert_rows_equal

SOURCES = ["hot"] * 30 + ["b"] * 8 + ["Z", "é", "😀", "￮", "", None, None, None]
ROWS = [
    (doc_id, "word " * (doc_id % 23), SOURCES[doc_id % len(SOURCES)])
    for doc_id in range(2000, 8000)
]
ROWS += [(1, None, "blank"), (2, " ", "blank"), (3, "two words", "A")]


def reference_targets(sizes, budget):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return shares | capped
        for source in sources_over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_each_mix_meets_targets_and_is_subset_of_next_budget(spark):
    documents = make_corpus(spark, ROWS)
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    mix = plan_mix(documents, cyclic_weights(documents, (5, 2, 1)), budgets=(0.2, 1, 4))
    previous_copies = Counter()

    for budget in mix.budgets:
        targets, sampled_sizes, report = (
            reference_targets(sizes, budget),
            Counter(),
            mix.report(budget).collect(),
        )
        assert_rows_equal(
            [row[:3] for row in report],
            [(doc_id, name, len(split_words(text))) for doc_id, text, name in ROWS],
        )
        for row in report:
            assert (row.source_size, row.target) == (
                sizes[row.source],
                pytest.approx(targets[row.source]),
            )
            assert (
                previous_copies[row.doc_id] <= row.copies <= 3
                and row.taken == row.copies * row.size
            )
            sampled_sizes[row.source] += row.taken
        assert all(
            abs(sampled_sizes[source] - targets[source]) <= 22 / 2 for source in sizes
        )
        previous_copies = Counter({row.doc_id: row.copies for row in report})
        assert (
            Counter(
                doc_id
                for doc_id, _ in collect_passthrough_rows(mix.apply(documents, budget))
            )
            == previous_copies
        )
    with pytest.raises(ValueError, match="planned"):
        mix.report(0.5)


def test_edge_case_mix_is_independent_of_partitioning(spark):
    rows = [
        (*row, source)
        for row in make_edge_case_rows()
        for source in ("a", None, "unweighted")
    ]
    weights = spark.sql(
        "select * from values ('a', 1), ('a', 1), (null, 1), ('absent', 9) weights(source, weight)"
    )
    first, second = (
        plan_mix(make_corpus(spark, rows, partitions), weights).report().collect()
        for partitions in (1, 5)
    )
    assert_rows_equal(first, second)
    sampling_rates = {row.source: row.target / row.source_size for row in first}
    assert len(first) == len(rows) and sampling_rates == pytest.approx(
        {"a": 2, None: 1, "unweighted": 0}
    )


def test_empty_corpus_returns_no_rows(spark):
    documents = make_corpus(spark, [])
    assert plan_mix(documents, cyclic_weights(documents, (1,))).report().collect() == []
