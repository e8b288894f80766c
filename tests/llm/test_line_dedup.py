import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from storkline.llm.line_dedup import (
    apply_keep_bitmaps,
    encode_bitmap,
    kept_line_ranges,
    get_deduplicated_texts,
    build_keep_bitmaps,
)
from tests.llm.support import (
    ascii_lower,
    make_corpus,
    make_edge_case_rows,
    collect_passthrough_rows,
    make_prose,
)
from tests.support import assert_rows_equal

LINE = "Twenty code points é"


def reference_line_dedup(rows, min_documents):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            docs_by_line[normalize_line(line)].add(row)
    for row in rows:
        lines, kept_lines = (row[1] or "").split("\n"), []
        for line in lines:
            matching_docs = docs_by_line[normalize_line(line)]
            last_doc = max(
                matching_docs, key=lambda doc: (doc[0] is not None, doc[0] or 0)
            )
            if (
                len(normalize_line(line)) < 20
                or len(matching_docs) < min_documents
                or last_doc == row
            ):
                kept_lines.append(line)
        yield row[0], len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@given(st.sets(st.integers(0, 999)), st.integers(1000, 20_000))
def test_bitmap_round_trip(dropped_lines, n_lines):
    runs = kept_line_ranges(encode_bitmap(sorted(dropped_lines), n_lines))
    assert [line for run in runs for line in range(n_lines)[run]] == sorted(
        set(range(n_lines)) - dropped_lines
    )


def test_bitmap_encodes_long_runs_compactly():
    assert len(encode_bitmap(list(range(1000, 90_000)), 1_000_000)) == 8


@pytest.mark.parametrize("min_documents", [2, 3])
def test_keeps_duplicate_lines_only_in_last_document(
    spark, many_borders, min_documents
):
    rng = random.Random(1)
    variants = [
        LINE,
        f" \t{LINE}\r",
        "TWENTY CODE POINTS é",
        "Twenty code points É",
        LINE[1:],
        f" {LINE}",
        "",
    ]
    line_pool = variants * 12 + [make_prose(seed, 6) for seed in range(150)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 8))))
        for doc_id in range(130)
    ]
    rows += [
        *make_edge_case_rows(),
        rows[3],
        rows[3],
        (None, LINE),
        (2000, f"{LINE}\nown\n{LINE}\n"),
    ]

    documents = make_corpus(spark, rows)
    bitmaps = build_keep_bitmaps(documents, min_documents=min_documents)
    expected = list(reference_line_dedup(rows, min_documents))
    assert "text" not in bitmaps.columns and expected[-1] == (2000, 4, 0, rows[-1][1])
    assert_rows_equal(get_deduplicated_texts(documents, bitmaps), expected)
    assert_rows_equal(
        collect_passthrough_rows(apply_keep_bitmaps(documents, bitmaps)),
        [(row[0], row[3]) for row in expected],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_corpus_without_long_lines_is_unchanged(spark, rows):
    documents = make_corpus(spark, rows)
    assert_rows_equal(
        get_deduplicated_texts(documents, build_keep_bitmaps(documents)),
        reference_line_dedup(rows, 3),
    )
