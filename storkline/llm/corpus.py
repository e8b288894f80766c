"""Column expressions and sampling helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storkline.operators.skew import top_n_per_key
from storkline.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory: `documents`, `labels` or `pages`."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def identity() -> Column:
    """Return a non-null join key that distinguishes rows by id and text. It sorts by id, nulls last.

    Its type is unchanged by a Parquet round trip, because a cast in a join would add a shuffle.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(text_or_empty()))
    return key.cast("struct<no_id: boolean, doc_id: bigint, text_hash: bigint>").alias(
        "identity"
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid collisions with temporary columns. Select `row.*` to unpack."""
    return F.struct("*").alias("row")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return (`doc_id`, `text`, `label`) for up to `max_rows` labelled documents, sampled by id hash.

    Null labels and null ids are skipped. An id labelled both 0 and 1 resolves to 1. Only the sampled ids are
    broadcast, and only their texts are shuffled.
    """
    valid_labels = labels.select(
        document_id(), (F.col(label_column) != 0).cast("int").alias("label")
    ).dropna()
    stride = max(1, valid_labels.count() // (2 * max_rows))
    sampled_labels = (
        valid_labels.filter(F.pmod(F.xxhash64("doc_id"), stride) == 0)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select(document_id(), text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return top_n_per_key(texts, ["doc_id"], ["text"])
