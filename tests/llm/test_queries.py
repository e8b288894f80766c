"""Tests for the built-in queries and the pipeline on the sample corpus."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from storkline.llm import queries
from storkline.llm.tokenizing import tokenizer_file
from storkline.storage.scratch import stage
from storkline.storage.table import Table
from tests.llm.support import (
    ascii_lower,
    make_corpus,
    make_edge_case_rows,
    collect_passthrough_rows,
    split_words,
)
from tests.support import Stopped, assert_rows_equal, read_table_rows


def count_outcomes(sample_dir, label_column, predictions_df):
    """Return confusion matrix counts keyed by (label, prediction)."""
    labels = {
        row["doc_id"]: row[label_column]
        for row in read_table_rows(sample_dir, "labels")
    }
    return Counter(
        (labels[doc_id], int(prediction))
        for doc_id, prediction in predictions_df.collect()
        if doc_id in labels
    )


@pytest.mark.parametrize(
    ("function", "sql"),
    [
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
    ],
    ids=["lines", "copies"],
)
def test_query_matches_reference_sql(spark, sample_dir, function, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        result = function(spark, sample_dir)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def test_stored_token_ids_match_tokenizer_output(spark, sample_dir):
    documents = sorted(
        (row["doc_id"], row["text"] or "")
        for row in read_table_rows(sample_dir, "documents")
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.STORE_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in documents:
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_rows_equal(queries.stored_token_ids(spark, sample_dir), expected)


def test_extracts_article_text_from_pages(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)


def test_detects_held_out_toxic_documents(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores.collect()
    )
    counts = count_outcomes(
        sample_dir, "toxic", scores.filter("held_out").select("doc_id", "predicted")
    )
    assert counts[1, 1] >= counts[1, 0] and counts[0, 1] <= 0.02 * counts[0, 0]


@pytest.mark.parametrize(
    "function", [queries.quality_verdicts, queries.resampled_documents]
)
def test_keeps_high_quality_and_drops_low_quality_documents(
    spark, sample_dir, function
):
    counts = count_outcomes(
        sample_dir, "quality", function(spark, sample_dir).select("doc_id", "kept")
    )
    assert counts[1, 1] > 9 * counts[1, 0] and counts[0, 0] > 9 * counts[0, 1]


def test_fingerprints_are_formatted_as_16_hex_digits(spark, sample_dir):
    groups = queries.near_duplicates(spark, sample_dir).collect()
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) and row.component_id <= row.doc_id
        for row in groups
    )


def test_each_stage_consumes_previous_stage_output(spark, sample_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["quality"]
    }
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    original = max(
        (row for row in rows if row[0] in high_quality_ids),
        key=lambda row: len(set(row[1].split())),
    )
    injected_duplicates = [
        (5000, original[1].replace(" ", "", 1), None),
        (5001, ascii_lower(original[1]), None),
    ]
    docs, id_counts_by_stage = (
        make_corpus(spark, rows + injected_duplicates + make_edge_case_rows()),
        [],
    )
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, sample_dir))
        id_counts_by_stage.append(
            Counter(doc_id for doc_id, _ in collect_passthrough_rows(docs))
        )

    filtered, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert filtered > exact_deduped > near_deduped
    assert set(mixed) < set(near_deduped)
    assert max(mixed[doc_id] / near_deduped[doc_id] for doc_id in mixed) == 3
    assert [
        (counts[5000], counts[5001])
        for counts in (filtered, exact_deduped, near_deduped)
    ] == [(1, 1), (0, 1), (0, 0)]
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert Counter(row.doc_id for row in chunks.filter("start = 0").collect()) == mixed


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_normally_filtered_upstream(
    spark, sample_dir, name
):
    docs = make_corpus(spark, make_edge_case_rows()).withColumn(
        "piece", F.create_map(F.lit("not"), F.lit("sortable"))
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    if name == "packing":
        assert_rows_equal(
            result.filter("start = 0").select("doc_id"),
            [row[:1] for row in make_edge_case_rows()],
        )
        assert_rows_equal(
            result.filter("doc_tokens = 1").select("doc_id"),
            [(1000,), (1001,), (None,)],
        )
        return

    retained_rows = collect_passthrough_rows(result.drop("piece"))
    blank_doc_ids = [row[0] for row in retained_rows if not split_words(row[1])]
    copy_count = [row[0] for row in retained_rows].count(1104)
    if name == "source_mixing":
        assert Counter(retained_rows) == Counter(make_edge_case_rows())
    else:
        expected = {
            "quality_rules": ([], 3),
            "exact_dedup": ([1002], 1),
            "simhash_near_dedup": ([1000], 1),
        }
        assert (blank_doc_ids, copy_count) == expected[name]


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_returns_all_token_ids_and_cleans_up_intermediate_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "storkline.storage.scratch._shared_folder", lambda _: str(tmp_path)
    )
    chunks = corpus_pipeline.run(spark, sample_dir).collect()
    assert [path.name for path in tmp_path.glob("*/*")] == ["packing"]

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    rows = read_table_rows(sample_dir, "documents")
    token_ids_by_doc = {
        row["doc_id"]: tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        + [1]
        for row in rows
    }
    for chunk in chunks:
        assert (
            np.frombuffer(chunk.ids, "<u4").tolist()
            == token_ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert zlib.crc32(chunk.ids) == chunk.ids_crc32
    assert sum(chunk.length for chunk in chunks) == sum(
        len(token_ids_by_doc[chunk.doc_id]) for chunk in chunks if not chunk.start
    )


def test_interrupted_build_resumes_after_last_committed_stage(
    spark, sample_dir, tmp_path, stop_before_commit
):
    stop_before_commit(tmp_path / "source_mixing")
    with pytest.raises(Stopped):
        corpus_pipeline.build_sequences(spark, sample_dir, str(tmp_path))
    sequences = corpus_pipeline.build_sequences(
        spark, sample_dir, str(tmp_path)
    ).collect()

    attempts = Counter(path.parent.name for path in tmp_path.glob("*/commit_id=*"))
    assert attempts == dict.fromkeys(
        [*dict(corpus_pipeline.STAGES), "sequences"], 1
    ) | {"source_mixing": 2}
    chunks = Table.open(spark, f"{tmp_path}/packing").read().collect()
    assert (
        sum(row.n_tokens for row in sequences)
        == sum(chunk.length for chunk in chunks)
        > 0
    )
