"""Tests for conforming and validating DataFrames whose column names are the source headers."""

from datetime import datetime

import pytest

from storkline.contract import Contract, Range
from storkline.errors import ContractViolation
from storkline.operators.conform import (
    check_contract,
    conform,
    enforce_contract,
    split_by_rules,
)
from storkline.sources.tables import read_csv_rows
from tests.awkward import NAN
from tests.support import VALID_CELLS, assert_rows_equal


def sheet(spark, *row_overrides: dict):
    """Create a typed DataFrame with one row per dict of overrides applied to `VALID_CELLS`."""
    rows = [VALID_CELLS | overrides for overrides in row_overrides]
    return spark.createDataFrame([tuple(row.values()) for row in rows], list(rows[0]))


def test_normalizes_headers_and_drops_placeholder_columns(spark):
    raw_df = spark.createDataFrame(
        [tuple("abcdef")],
        [" País Nº ", "Unnamed: 1", "_c2", "_c7", "a.b`c", "unnamed_x"],
    )
    assert conform(raw_df).first().asDict() == {"pais_no": "a", "c7": "d", "abc": "e"}


def test_rejects_duplicate_normalized_headers(spark):
    with pytest.raises(ContractViolation, match="duplicate_header: 'sexo'"):
        conform(sheet(spark, {"Sexo ": "F"}))


def test_casts_only_present_contract_columns_and_preserves_other_types(spark):
    birth_date = datetime(2023, 12, 24)
    typed_cells = {
        "Fecha Nacimiento": birth_date,
        "Edad Madre": 30.0,
        "Edad Padre": " 33.9",
        "Nivel educativo madre": 3,
    }
    row = conform(
        sheet(spark, typed_cells | {"Vivo": True, "Talla": NAN, "Nota": " \xa0"})
    ).first()
    assert row[3:] == (birth_date, 30, "Villa Uno", 33, "3", True, None, None)
    assert "nivel_educativo_padre" not in row


def test_reports_all_missing_columns_before_range_checks(spark):
    with pytest.raises(ContractViolation, match="missing_columns: sexo, edad_padre"):
        enforce_contract(sheet(spark, {"Edad Madre": 9}).drop("Edad Padre", "SEXO"))


def test_reports_first_failed_check_and_counts_all_violations(spark):
    runs = [
        ("bounds", 10.0, 2000),
        ("bounds", 60.0, 2035),
        ("bounds", NAN, None),
        ("year", 30.0, 2036),
    ]
    runs += [("both", 9.0, 1999), ("both", 61.0, 2020), ("fraction", 30.5, 1999)]
    raw_df = sheet(
        spark,
        *[{"Run": run, "Edad Madre": age, " Año ": year} for run, age, year in runs]
    )
    expected = [
        ("bounds", 3, 2, 0, 2, 0, 0, "ok"),
        ("year", 1, 1, 0, 1, 1, 1, "ano_range"),
        ("both", 2, 2, 2, 2, 1, 2, "edad_madre_range"),
        ("fraction", 1, 0, 0, 1, 1, 1, "fractional"),
    ]
    assert_rows_equal(check_contract(raw_df, by=["run"]), expected)


def test_fractional_value_is_rejected_in_numeric_column_but_truncated_in_string_column(
    spark,
):
    assert (
        enforce_contract(sheet(spark, {"Edad Madre": "60.5"})).first().edad_madre == 60
    )
    with pytest.raises(ContractViolation) as exc_info:
        enforce_contract(sheet(spark, {"Edad Madre": 30.5}))
    assert exc_info.value.verdict == "fractional"


def test_quarantines_invalid_rows_with_raw_values_and_violated_rules(spark):
    valid_df, invalid_df = split_by_rules(
        sheet(spark, {"Edad Madre": "30"}, {"Edad Madre": " 9.9", " Año ": 1999})
    )
    assert valid_df.count() == 1
    expected = [(9, " 9.9", ["edad_madre_range", "ano_range"])]
    assert_rows_equal(
        invalid_df.select("edad_madre", "raw.edad_madre", "broken_rules"), expected
    )


def test_supports_custom_contract(spark):
    stays_contract = Contract(
        required=("noches",),
        integers=("noches",),
        ranges=(Range("absent", 0, 1), Range("noches", low=1)),
    )
    raw_df = spark.createDataFrame([("3",), ("0",), ("N/A",)], ["Noches"])
    assert_rows_equal(
        check_contract(raw_df, stays_contract), [(3, 2, 1, 1, "noches_range")]
    )


def test_csv_reader_preserves_original_headers(spark, tmp_path):
    (tmp_path / "extract.csv").write_text('Sexo,,sexo\nF,x,"dijo ""sí"""\n', "utf-8")
    raw_df = read_csv_rows(spark, str(tmp_path / "extract.csv"))
    assert raw_df.columns == ["Sexo", "", "sexo"] and raw_df.first() == (
        "F",
        "x",
        'dijo "sí"',
    )
