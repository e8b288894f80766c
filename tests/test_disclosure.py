"""Tests for statistical disclosure control in publicly released tables."""

from collections import Counter, defaultdict
from itertools import product

from tests.support import parametrize_queries


@parametrize_queries("gold_public_counts")
def test_suppressed_counts_cannot_be_inferred_from_published_counts(result, data_dir):
    counts_by_municipality_year = defaultdict(list)
    for row in result.rows:
        counts_by_municipality_year[
            row.municipality_id, row.ano, row.year_births
        ].append(row.births)
    for (*_, total), counts in counts_by_municipality_year.items():
        published_counts = [count for count in counts if count is not None]
        candidates = product(range(1, 5), repeat=counts.count(None))
        feasible_candidates = [
            candidate
            for candidate in candidates
            if total in (None, sum(published_counts) + sum(candidate))
        ]
        assert feasible_candidates and min(published_counts, default=5) >= 5
        assert all(set(values) == {1, 2, 3, 4} for values in zip(*feasible_candidates))


@parametrize_queries("research_microdata_release")
def test_microdata_release_satisfies_k_anonymity(result, data_dir):
    assert min(Counter(row[:6] for row in result.rows).values()) >= 5
