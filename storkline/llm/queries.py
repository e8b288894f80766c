"""Predefined corpus queries. Each takes a SparkSession and a directory containing `documents`, `labels` and `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storkline.llm.corpus import sample_labelled_documents, read_corpus
from storkline.llm.exact_dedup import find_exact_duplicates
from storkline.llm.html_extraction import extract_main_text, fit_to_markup
from storkline.llm.importance import fit_log_ratios, importance_resample
from storkline.llm.line_dedup import get_deduplicated_texts, build_keep_bitmaps
from storkline.llm.mixing import MixPlan, cyclic_weights, plan_mix
from storkline.llm.packing import tokenize_into_pieces, pack_pieces
from storkline.llm.quality_rules import fit_quality_trees, score_quality
from storkline.llm.simhash import near_duplicate_groups
from storkline.llm.token_store import read_token_store, write_token_store
from storkline.llm.tokenizing import tokenizer_file
from storkline.llm.toxicity import fit_toxicity, score_toxicity
from storkline.storage.scratch import scratch_folder, stage

STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
TOXICITY_THRESHOLD = 0.3
TARGET_ROWS, RESAMPLED_SHARE = 20_000, 0.8
SOURCE_WEIGHTS = (5, 2, 1)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a token store and return each one's start offset, token count and checksum."""
    path = scratch_folder(spark)
    write_token_store(
        read_corpus(spark, data_dir),
        path,
        tokenizer_file(STORE_TOKENIZER),
        STORE_END_ID,
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its text after line deduplication."""
    documents = read_corpus(spark, data_dir)
    deduplicated = get_deduplicated_texts(documents, build_keep_bitmaps(documents))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
),
shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(keeper = doc_id, true) AS kept FROM keyed LEFT JOIN shared USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT kept) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (kept), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and a model trained on `labels`."""
    documents = read_corpus(spark, data_dir)
    return score_quality(
        documents, fit_quality_trees(documents, read_corpus(spark, data_dir, "labels"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a classifier trained on the pages' own markup."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_to_markup(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep from each group."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, row_number() OVER best_first = 1 AS kept, text_sha256
FROM digests
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the ids are `held_out` from training for evaluation."""
    documents = read_corpus(spark, data_dir)
    model = fit_toxicity(
        documents, read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_matches",
        "n_misspelt",
        "n_mentioned",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights with documents labelled good as the target, and flag the rows in an 80% sample."""
    documents = read_corpus(spark, data_dir)
    positive_labels = read_corpus(spark, data_dir, "labels").filter("quality = 1")
    target = stage(
        sample_labelled_documents(documents, positive_labels, "quality", TARGET_ROWS)
    )
    return importance_resample(
        documents, fit_log_ratios(documents, target), RESAMPLED_SHARE
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def weighted_mix(documents: DataFrame) -> MixPlan:
    """Plan a data mix the same size as the corpus, assigning SOURCE_WEIGHTS to sources round-robin."""
    return plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted mix, along with its source's size and target."""
    report = weighted_mix(read_corpus(spark, data_dir)).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most 2,048 tokens."""
    return tokenize_into_pieces(
        documents, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed 2,048-token sequences, with a checksum in place of its token ids."""
    pieces = token_pieces(read_corpus(spark, data_dir))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )
