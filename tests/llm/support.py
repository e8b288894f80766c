"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """row identity key part position size rank length start ids kept score verdict found weight winner
    precedence text_sha256 fingerprint component copies target source_key n_lines n_dropped _place a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two  Words ",
    "It's  a  no-break  space 　\n and\x1c \x85 a\x00 null",
    "ÉCOLE école İstanbul ΟΔΟΣ straße 日本語 の 😀 é ́ <|endoftext|> end <|endoftext|>",
    "x" * 5000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def make_prose(seed: int, n_words: int = 60) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(
            rng.choices(["ba", "ke", "li", "no", "ru", "ga", "pe"], k=rng.randint(1, 4))
        )
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with edge-case and very long texts, null/negative/reused IDs and duplicate rows."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (1100, make_prose(1100, 200_000)),
        (-5, make_prose(-5)),
        (None, None),
    ]
    return rows + [
        (None, make_prose(1101)),
        (1102, make_prose(1102)),
        (1102, make_prose(1103)),
        *[(1104, make_prose(1104))] * 3,
    ]


def make_corpus(spark, rows: Iterable[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding `CONFLICTING_COLUMNS`."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *extra_columns)
    )


def make_label_table(spark, column: str, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), column: pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_passthrough_rows(documents: DataFrame) -> list[tuple]:
    """Collect (doc_id, text) pairs, asserting that the column list and extra column values are unchanged."""
    assert documents.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    rows = documents.collect()
    assert all(list(row[3:]) == CONFLICTING_COLUMNS for row in rows)
    return [row[:2] for row in rows]


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
