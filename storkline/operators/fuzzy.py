"""Fuzzy-join strings within a small edit distance, without a cross join.

If a name is split into k + 1 segments, k edits must leave at least one segment intact and near its original position.
An equi-join on segments therefore finds every match (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEGMENT_KEY = ["_length", "_piece_no", "_piece"]


def _pieces(
    df: DataFrame, column: str, max_distance: int, probes: list[tuple[int, int, int]]
) -> DataFrame:
    """Explode `column` into segment join keys, one per probe (length difference, segment index, shift)."""
    length_diff, segment_index, shift = (F.col("_probe")[index] for index in range(3))
    name_length = F.length(column) - length_diff

    def get_offset(index: Column) -> Column:
        return F.floor(name_length * index / (max_distance + 1)).cast("int")

    start = get_offset(segment_index) + shift
    segment = F.substring(
        column, start + 1, get_offset(segment_index + 1) - get_offset(segment_index)
    )
    return (
        df.withColumn("_probe", F.explode(F.lit([list(probe) for probe in probes])))
        .filter(start >= 0)
        .withColumns(dict(zip(_SEGMENT_KEY, (name_length, segment_index, segment))))
    )


def fuzzy_join(texts: DataFrame, names: DataFrame, max_distance: int) -> DataFrame:
    """Return all distinct (`text`, `name`, `distance`) rows with a Levenshtein distance of at most `max_distance`."""
    name_probes = [(0, segment_index, 0) for segment_index in range(max_distance + 1)]
    # At most `segment_index` edits precede the intact segment, and at most `max_distance - segment_index` follow it.
    text_probes = [
        (length_diff, segment_index, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(max_distance + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    ]
    return (
        _pieces(texts, "text", max_distance, text_probes)
        .join(_pieces(names, "name", max_distance, name_probes), _SEGMENT_KEY)
        .select(
            "text",
            "name",
            F.levenshtein("text", "name", max_distance).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )
