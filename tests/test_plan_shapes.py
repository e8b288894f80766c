"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from storkline.operators.skew import SLICE_ROWS
from storkline.plans import certificates, gold, quality, silver
from storkline.storage.table import Table
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_rows_equal,
    birth,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def written_plans(monkeypatch, plan):
    """Capture the physical plan of every DataFrame written to a table or scratch space during the test."""
    plans = []

    def capture_plans(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_plans(getattr(DataFrameWriter, name))
        )
    return plans


def test_conform_uses_no_shuffle_or_python_udf(spark, awkward_dir, plan):
    assert not re.search(
        "Exchange|Python", plan(silver.silver_conform(spark, awkward_dir))
    )


def test_contract_rules_share_one_column_pruned_scan(spark, awkward_dir, plan):
    read_schemas = re.findall(
        "ReadSchema: (.*)",
        plan(quality.contract_verdict_by_partition(spark, awkward_dir)),
    )
    assert read_schemas == ["struct<ingest_date:date,ano:string,edad_madre:string>"]


def test_old_versions_are_dropped_before_the_shuffle(spark, awkward_dir, plan):
    plan_text = plan(gold.gold_parental_age_gap(spark, awkward_dir))
    assert re.search(
        "Exchange hashpartitioning.numero_certificado.*\n.*WindowGroupLimit.*Partial",
        plan_text,
    )
    assert "observaciones" not in plan_text


def test_append_only_table_read_avoids_join_and_prunes_partitions(
    spark, tmp_path, plan
):
    table = Table(spark, str(tmp_path), "day", ["sender"])
    for sender in "ab":
        table.publish(
            spark.range(3).select(
                F.col("id").alias("day"), F.lit(sender).alias("sender")
            )
        )
    plan_text = plan(table.read().filter("day = 1 AND sender = 'a'"))
    assert "Join" not in plan_text and re.search(
        r"PartitionFilters: \[[^]]*day.*PushedFilters: \[[^]]*sender", plan_text
    )


def test_certificate_history_uses_one_shuffle(spark, awkward_dir, written_plans):
    certificates.certificate_history(spark, awkward_dir)
    (plan_text,) = written_plans
    assert plan_text.count("Exchange") == plan_text.count("FileScan") == 1


def test_upsert_without_duplicates_shuffles_full_rows_once(
    spark, awkward_dir, written_plans
):
    certificates.births_upsert(spark, awkward_dir)
    (plan_text,) = [
        plan_text
        for plan_text in written_plans
        if "sexo" in plan_text and "FileScan" in plan_text
    ]
    assert (
        plan_text.count("Exchange") == 1
        and "Sort" not in plan_text.partition("Exchange")[2]
    )


@pytest.mark.parametrize(
    ("name", "reduction"),
    [
        ("births_upsert", "SortAggregate.*partial_max"),
        ("certificate_history", "WindowGroupLimit.*Partial"),
    ],
)
def test_hot_certificate_key_is_reduced_map_side(
    spark, tmp_path, written_plans, name, reduction
):
    days = [DAY_1, DAY_2, DAY_3] * SLICE_ROWS
    hot_key_rows = [
        birth(n, numero_certificado=0, ingest_date=day, edad_padre=str(n))
        for n, day in enumerate(days)
    ]
    data_dir = write_tables(
        tmp_path, birth_rows=[*hot_key_rows, *map(birth, range(-500, 0))]
    )
    assert_rows_equal(
        getattr(certificates, name)(spark, data_dir), fetch_sql_rows(name, data_dir)
    )
    assert re.search(
        f"Exchange hashpartitioning.numero_certificado.*\n.*{reduction}",
        written_plans[-1],
    )
