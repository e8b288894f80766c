"""Normalization of column headers and manually entered category labels.

Spark has no Unicode decomposition, so these functions run in Python on Arrow batches, once per distinct
string in each batch.
"""

import re
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from storkline.functions.text import token_to_null

PLACEHOLDER = "unnamed"

_WORD = re.compile(r"[^\s_]+")
_ASCII_RUN = re.compile("[a-z0-9]+")


def clean_name(text: str) -> str:
    """Normalize a string to ASCII snake_case: ' País Nº' becomes 'pais_no'.

    Decomposition runs after lowercasing, so any uppercase letters it produces are dropped: '№' becomes 'o'.
    """
    words = _WORD.findall(unicodedata.normalize("NFKD", text.lower()))
    return "_".join(filter(None, ("".join(_ASCII_RUN.findall(word)) for word in words)))


def column_name(header: str | None, position: int) -> str:
    """Normalize a header. A null or empty header becomes the placeholder 'unnamed_<position>'."""
    return clean_name(header) if header else f"{PLACEHOLDER}_{position}"


def _clean_names(texts: pa.Array) -> pa.Array:
    encoded = pc.dictionary_encode(texts)
    names = [clean_name(text) for text in encoded.dictionary.to_pylist()]
    return pa.array(names, pa.string()).take(encoded.indices)


def _empty_to_null(texts: pa.Array) -> pa.Array:
    return pc.if_else(pc.equal(texts, ""), None, texts)


def _normalize_labels(texts: pa.Array) -> pa.Array:
    return _empty_to_null(_clean_names(texts))


def _clean_name_lists(lists: pa.Array) -> pa.Array:
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    return pa.ListArray.from_arrays(
        offsets, _clean_names(_empty_to_null(lists.flatten())), mask=lists.is_null()
    )


def normalize_label(text: Column) -> Column:
    """Normalize an already cleaned string with `clean_name`, returning null if the result is empty."""
    return F.arrow_udf(_normalize_labels, StringType())(text)


def raw_label(cell: Column) -> Column:
    """Normalize a raw cell to a label, mapping null tokens to null."""
    return normalize_label(token_to_null(cell))


def column_names(headers: Column) -> Column:
    """Normalize every header in a header row, following the same rules as `column_name`."""
    names = F.arrow_udf(_clean_name_lists, ArrayType(StringType()))(headers)
    return F.transform(
        names,
        lambda name, position: F.coalesce(
            name, F.format_string(f"{PLACEHOLDER}_%d", position)
        ),
    )


def is_placeholder(name: Column) -> Column:
    """Return whether a column name is a placeholder for a missing header. Silver drops such columns."""
    return name.startswith(PLACEHOLDER)


def drop_placeholder_names(names: Column) -> Column:
    """Remove placeholder column names, preserving order and duplicates."""
    return F.filter(names, lambda name: ~is_placeholder(name))


def missing_names(expected: tuple[str, ...], names: Column) -> Column:
    """Return the `expected` names that are missing from `names`, in their original order."""
    return F.array_except(F.lit(list(expected)).cast("array<string>"), names)
