"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last return rows
of `documents`, with any extra columns passed through. Empty input produces empty output.

    spark-submit corpus_pipeline.py hdfs:///corpus hdfs:///corpus-build
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storkline.llm.corpus import read_corpus
from storkline.llm.exact_dedup import drop_exact_duplicates
from storkline.llm.packing import assemble_sequences, pack_pieces
from storkline.llm.quality_rules import drop_low_quality, fit_quality_trees
from storkline.llm.queries import token_pieces, weighted_mix
from storkline.llm.simhash import drop_near_duplicates
from storkline.session import get_session
from storkline.storage.scratch import scratch_folder, scratch_scope
from storkline.storage.table import Table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. The trees are trained on `labels`."""
    return drop_low_quality(
        docs, fit_quality_trees(docs, read_corpus(spark, sf_dir, "labels"))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, including nulls, ignoring whitespace. Keep the longest, breaking ties by lowest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights. A row appears zero to three times and keeps its id."""
    return weighted_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token chunks of every row, including duplicates, with their `ids`, checksum and sequence position.

    A null or empty text produces only the end-of-document token.
    """
    packed = pack_pieces(token_pieces(docs)).withColumn("ids_crc32", F.crc32("ids"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def _run_stages(spark: SparkSession, stages: list, sf_dir: str) -> DataFrame:
    """Run the stages and return the last one's output. Its input and scratch tables are freed after the write."""
    if not stages:
        return read_corpus(spark, sf_dir)
    *upstream_stages, (name, apply_stage) = stages
    path = f"{scratch_folder(spark)}/{name}"
    with scratch_scope():
        apply_stage(
            spark, _run_stages(spark, upstream_stages, sf_dir), sf_dir
        ).write.parquet(path)
    return spark.read.parquet(path)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir` and return the packed token chunks.

    Each stage's output is materialized in the shared scratch directory. At most two outputs are stored at a time.
    """
    return _run_stages(spark, STAGES, sf_dir)


def build_sequences(
    spark: SparkSession, data_dir: str, output_dir: str, pad_id: int = 0
) -> DataFrame:
    """Apply all stages and return the padded training sequences. Rerun to resume an interrupted build.

    Each stage's output, and finally `sequences`, is committed as a table of that name under `output_dir`. Committed
    tables are not rebuilt, so use a new `output_dir` whenever the corpus changes.
    """
    df = read_corpus(spark, data_dir)
    for name, apply_stage in STAGES:
        table = Table(spark, f"{output_dir}/{name}")
        with scratch_scope():
            df = (
                table.read()
                if table.exists()
                else table.publish(apply_stage(spark, df, data_dir))
            )
    sequences = Table(spark, f"{output_dir}/sequences")
    return (
        sequences.read()
        if sequences.exists()
        else sequences.publish(assemble_sequences(df, pad_id))
    )


def main(argv: list[str] | None = None) -> None:
    """Build the sequences and print the sequence and token counts."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="where each stage's table goes; name it again to resume a stopped build",
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the token id that fills up a sequence"
    )
    options = vars(parser.parse_args(argv))
    count, tokens = (
        build_sequences(get_session(), **options)
        .agg(F.count("*"), F.sum("n_tokens"))
        .first()
    )
    print(f"{count} sequences with {tokens or 0} tokens")


if __name__ == "__main__":
    main()
