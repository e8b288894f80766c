"""Tests for toxicity scoring. All insults and conversations are synthetic test data."""

from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storkline.llm.lexicon import LexiconTrie, allowed_edits
from storkline.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    make_corpus,
    make_label_table,
    make_edge_case_rows,
    make_prose,
)
from tests.support import assert_rows_equal

INSULTS = ["nitwit", "blockhead", "dunce"]


@cache
def distance(one, other):
    if not one or not other:
        return len(one) + len(other)
    costs = [distance(one[1:], other) + 1, distance(one, other[1:]) + 1]
    costs.append(distance(one[1:], other[1:]) + (one[0] != other[0]))
    if len(one) > 1 and one[1::-1] == other[:2]:
        costs.append(distance(one[2:], other[2:]) + 1)
    return min(costs)


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=3, max_size=10), unique=True, max_size=30),
    st.lists(st.text("abé😀", min_size=3, max_size=11), max_size=30),
)
def test_fuzzy_lookup_matches_brute_force(terms, words):
    words += [
        "",
        *terms,
        *(term[1::-1] + term[2:] for term in terms),
        *(term[1:] + "😀" for term in terms),
    ]
    term_indices, edit_counts = LexiconTrie(terms).nearest(pa.array(words, pa.string()))
    for word, term_index, edit_count in zip(words, term_indices, edit_counts):
        nearest = min(
            ((distance(word, term), index) for index, term in enumerate(terms)),
            default=(9, -1),
        )
        assert (edit_count, term_index) == (
            nearest if nearest[0] <= allowed_edits(len(word)) else (0, -1)
        )


def test_longest_term_matches_with_two_insertions():
    term_indices, edit_counts = LexiconTrie(["a" * 29]).nearest(
        pa.array(["a" * 31, "a" * 32])
    )
    assert (term_indices.tolist(), edit_counts.tolist()) == ([0, -1], [2, 0])


def test_learned_terms_are_flagged_when_misspelt_but_not_when_quoted(spark):
    def make_toxic_text(n):
        return f"{make_prose(n)} {INSULTS[n % 3]}, {make_prose(n + 1, 9)} {INSULTS[(n + 1) % 3]}!"

    rows = [
        (n, make_toxic_text(n) if n % 8 == 0 else make_prose(n)) for n in range(400)
    ]
    rows += [(n, f"{make_toxic_text(0)} zebra {n}") for n in range(400, 480, 8)]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows] + [
        (None, 1),
        (1000, None),
        (1001, 0),
    ]
    model = fit_toxicity(
        make_corpus(spark, rows + make_edge_case_rows()),
        make_label_table(spark, "toxic", labels),
    )
    assert sorted(model.terms) == sorted(INSULTS)

    toxic = [
        "You NITWIT,dunce!",
        "what a n1twit and blokkhaed",
        '"Fine," he said. Go away, you dunce, "now", nitwit',
    ]
    non_toxic = [
        'She wrote "what a nitwit and a dunce." and left',
        "the word «dunce», the term nitwit",
        "zebra",
        "dune",
    ]
    cases = [
        (n, f"{make_prose(n, 25)} {text} {make_prose(-n, 25)}")
        for n, text in enumerate(toxic + non_toxic)
    ]
    scored = sorted(score_toxicity(make_corpus(spark, cases), model).collect())
    assert [row.score >= 0.3 for row in scored] == [True] * len(toxic) + [False] * len(
        non_toxic
    )
    assert (scored[1].n_misspelt, scored[3].n_mentioned) == (2, 2)


def test_rare_word_is_learned_only_as_variant_of_lexicon_term(spark):
    insults = ["blockhead"] * 20 + ["blockheads giraffe"] * 2
    rows = [
        (n, f"{make_prose(n)} {insult}")
        for n, insult in enumerate(insults + [""] * 300)
    ]
    labels = make_label_table(
        spark, "toxic", [(n, int(n < len(insults))) for n, _ in rows]
    )
    assert fit_toxicity(make_corpus(spark, rows), labels).terms == [
        "blockhead",
        "blockheads",
    ]
    assert fit_toxicity(make_corpus(spark, rows), labels, max_terms=1).terms == [
        "blockhead"
    ]


def test_corroboration_excludes_strongest_match(spark):
    model = fit_toxicity(
        make_corpus(spark, []), make_label_table(spark, "toxic", []), seed_terms=INSULTS
    )
    no_match, one_match, two_matches = sorted(
        score_toxicity(
            make_corpus(spark, enumerate([None, "dunce", "dunce nitwit"])), model
        ).collect()
    )
    assert (
        no_match.corroboration
        == one_match.corroboration
        == 0
        < two_matches.corroboration
        == one_match.evidence
    )


def test_seed_terms_work_without_labels_and_context_does_not_leak_across_documents(
    spark,
):
    model = fit_toxicity(
        make_corpus(spark, []),
        make_label_table(spark, "toxic", []),
        seed_terms=["Dunce"],
    )
    rows = [
        *make_edge_case_rows(),
        *[(1, 'he said "so'), (2, "dunce"), (3, 'then" you')] * 20,
    ]
    scored = score_toxicity(make_corpus(spark, rows), model).collect()
    assert_rows_equal(
        [(row.doc_id, row.score >= 0.3) for row in scored],
        [(doc_id, doc_id == 2) for doc_id, _ in rows],
    )
    assert len({row.score for row in scored if row.doc_id == 2}) == 1 and all(
        0 < row.score < 1 for row in scored
    )


def test_model_without_toxic_examples_flags_nothing(spark):
    model = fit_toxicity(
        make_corpus(spark, [(1, "fine")]), make_label_table(spark, "toxic", [(1, 0)])
    )
    assert score_toxicity(make_corpus(spark, [(1, "dunce")]), model).first().score < 0.1
    assert score_toxicity(make_corpus(spark, []), model).collect() == []
