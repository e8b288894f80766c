"""Tests for sketches, samples and suggested ranges, compared with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from storkline.quality.deliveries import stratified_sample
from storkline.quality.rules import UNBOUNDED_COLUMNS, suggest_ranges
from storkline.quality.sketches import (
    PERCENTILES,
    distinct_counts,
    frequent_values,
    numeric_quantiles,
    store_id_sketches,
)
from storkline.register import MEASURES, TEXT_COLUMNS
from tests.by_hand import cleaned_rows
from tests.support import (
    DAY_1,
    DAY_2,
    assert_rows_equal,
    birth,
    make_dataframe,
    parametrize_queries,
    read_table_rows,
)


@parametrize_queries("approx_distinct_counts")
def test_distinct_counts_are_within_five_percent(result, data_dir):
    rows = cleaned_rows(data_dir)
    assert len(result.rows) == 2 * len({row["ingest_date"] for row in rows})
    for day, column, value_count, daily_estimate, cumulative_estimate in result.rows:
        daily_values = [
            row[column]
            for row in rows
            if row["ingest_date"] == day and row[column] is not None
        ]
        cumulative_values = {
            row[column] for row in rows if row["ingest_date"] <= day
        } - {None}
        assert value_count == len(daily_values)
        for estimate, exact in (
            (daily_estimate, len(set(daily_values))),
            (cumulative_estimate, len(cumulative_values)),
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_cumulative_counts_are_computed_from_stored_sketches(spark, tmp_path):
    store_id_sketches(
        make_dataframe(spark, "birth_rows", [birth(1), birth(2)]), str(tmp_path)
    )
    day_2_df = make_dataframe(
        spark, "birth_rows", [birth(2, ingest_date=DAY_2), birth(3, ingest_date=DAY_2)]
    )
    counts = distinct_counts(store_id_sketches(day_2_df, str(tmp_path)).read())
    certificate_counts = [
        (DAY_1, "numero_certificado", 2, 2, 2),
        (DAY_2, "numero_certificado", 2, 2, 3),
    ]
    assert_rows_equal(
        counts,
        [
            *certificate_counts,
            (DAY_1, "id_madre", 0, 0, 0),
            (DAY_2, "id_madre", 0, 0, 0),
        ],
    )


def _assert_quantiles(estimates, values_by_group):
    assert {row[:3] for row in estimates} == {
        (*group, pct) for group in values_by_group for pct in PERCENTILES
    }
    values_by_group = {
        group: sorted(values) for group, values in values_by_group.items()
    }
    for hospital_id, column, pct, count, estimate in estimates:
        values = values_by_group[hospital_id, column]
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert count == len(values) and lower_rank < upper_rank
        assert (
            lower_rank <= (pct + 0.5) * count / 100 + 1
            and upper_rank >= (pct - 0.5) * count / 100 - 1
        )


@parametrize_queries("approx_numeric_quantiles")
def test_percentiles_are_observed_values_within_rank_tolerance(result, data_dir):
    values_by_group = defaultdict(list)
    for row in cleaned_rows(data_dir):
        for column in ("edad_madre", "edad_padre", *MEASURES):
            if row[column] is not None:
                values_by_group[row["hospital_id"], column].append(float(row[column]))
                values_by_group[None, column].append(float(row[column]))
    _assert_quantiles(result.rows, values_by_group)


def test_percentiles_are_accurate_for_many_hospitals_and_distinct_values(spark):
    hospital_col = (
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id") % 300)
        .alias("hospital_id")
    )
    df = spark.range(150_000, numPartitions=5).select(
        hospital_col, F.sqrt("id").alias("talla_cm")
    )
    values_by_group = defaultdict(list)
    for i in range(150_000):
        values_by_group[i % 300 if i % 3 else 0, "talla_cm"].append(math.sqrt(i))
        values_by_group[None, "talla_cm"].append(math.sqrt(i))
    _assert_quantiles(numeric_quantiles(df, ["talla_cm"]).collect(), values_by_group)


def _assert_frequent_values(estimates, column, values):
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    estimates_by_value = {
        row.cell_text: row for row in estimates if row.column_name == column
    }
    assert {value for value, count in counts.items() if count >= total / 100} <= set(
        estimates_by_value
    )
    for value, row in estimates_by_value.items():
        assert (
            counts[value] >= total / 200 >= abs(row.estimated_rows - counts[value])
            and row.value_count == total
        )


@parametrize_queries("approx_frequent_values")
def test_reports_all_frequent_values_and_no_rare_values(result, data_dir):
    rows = read_table_rows(data_dir, "birth_rows")
    for column in TEXT_COLUMNS:
        _assert_frequent_values(result.rows, column, [row[column] for row in rows])


def test_finds_frequent_values_in_high_cardinality_column(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 100 == 0, "just in")
        .when(id_col % 210 == 1, "just out")
        .when(id_col < 1600, "one task")
    )
    df = spark.range(150_000, numPartitions=5).select(
        value_col.otherwise(id_col.cast("string")).alias("cell")
    )
    _assert_frequent_values(
        frequent_values(df, ["cell"]).collect(),
        "cell",
        df.toArrow()["cell"].to_pylist(),
    )


@parametrize_queries("audit_sample")
def test_sample_has_expected_size_and_uniform_distribution(result, data_dir):
    ids_by_hospital = defaultdict(list)
    for row in sorted(cleaned_rows(data_dir), key=lambda row: row["row_id"]):
        ids_by_hospital[row["hospital_id"]].append(row["row_id"])
    sample_sizes = Counter(row.hospital_id for row in set(result.rows))
    assert sample_sizes == {
        hospital: min(50, len(row_ids)) for hospital, row_ids in ids_by_hospital.items()
    }

    quartile_counts = Counter()
    for row_id, hospital, size, weight in result.rows:
        assert (size, weight) == (
            len(ids_by_hospital[hospital]),
            len(ids_by_hospital[hospital]) / sample_sizes[hospital],
        )
        quartile_counts[
            int(4 * (ids_by_hospital[hospital].index(row_id) + 0.5) / size)
        ] += 1
    assert all(
        abs(quartile_counts[i] - sample_sizes.total() / 4)
        <= 2.5 * math.sqrt(sample_sizes.total())
        for i in range(4)
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(1000).select(
        F.col("id").alias("row_id"), F.lit(1).alias("hospital_id")
    )
    sample = set(stratified_sample(df).collect())
    assert sample == set(
        stratified_sample(
            df.repartition(3).sortWithinPartitions(F.desc("row_id"))
        ).collect()
    )
    assert sample != set(stratified_sample(df, seed=1).collect())


def _expected_clipping_stats(column, values):
    counts, passes = Counter(map(Fraction, values)), 0
    while counts:
        mean = sum(value * count for value, count in counts.items()) / counts.total()
        variance = (
            sum((value - mean) ** 2 * count for value, count in counts.items())
            / counts.total()
        )
        inliers = Counter(
            {
                value: count
                for value, count in counts.items()
                if (value - mean) ** 2 <= 16 * variance
            }
        )
        if inliers == counts:
            return (
                column,
                len(values),
                len(values) - counts.total(),
                passes,
                *map(float, (min(counts), max(counts), mean)),
            )
        counts, passes = inliers, passes + 1
    return column, 0, 0, 0, None, None, None


@parametrize_queries("range_bounds_suggestion")
def test_suggested_ranges_match_exact_sigma_clipping(result, data_dir):
    rows = cleaned_rows(data_dir)
    expected = [
        _expected_clipping_stats(
            name, [row[name] for row in rows if row[name] is not None]
        )
        for name in UNBOUNDED_COLUMNS
    ]
    assert_rows_equal(result.rows, expected)


def test_clipping_handles_extreme_values_and_keeps_boundary_values(spark):
    columns = {
        "huge": [1.0, 2.0, 3.0] * 20 + [1e6, 1e30, -1.7e308],
        "on_limit": [0.0] * 16 + [1.0],
        "constant": [0.1] * 30,
        "empty": [],
    }
    rows = [
        [values[i] if i < len(values) else None for values in columns.values()]
        for i in range(63)
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in columns))
    assert_rows_equal(
        suggest_ranges(df, list(columns)),
        [_expected_clipping_stats(*column) for column in columns.items()],
    )
