"""Tests for parsing and normalizing individual cell values."""

import sys
from datetime import date
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storkline.functions.dates import birth_date, resolve_ingest_date
from storkline.functions.names import clean_name, column_names, raw_label
from storkline.functions.numbers import (
    exact_integer,
    has_fraction,
    resists_integer,
    to_integer,
)
from storkline.functions.text import NULL_TOKENS, WHITE_SPACE, clean_text
from tests import by_hand
from tests.awkward import CELLS, INF, NAN

COLUMN_NAME_CASES = {
    "  Año ": "ano",
    "Fecha  Nacimiento": "fecha_nacimiento",
    "EDAD-MADRE": "edadmadre",
    "Nº Hijos": "no_hijos",
    "Área (km²)": "area_km2",
    "Nivel_ educativo _madre": "nivel_educativo_madre",
    "a\N{NO-BREAK SPACE}b": "a_b",
    "a\N{ZERO WIDTH SPACE}b": "ab",
    "__x__": "x",
    "İstanbul": "istanbul",
    "Straße": "strae",
    "Tel™": "tel",
    "№": "o",
    "ﬁn": "fin",
    "½ hora": "12_hora",
    "Ⅳ": "iv",
    "\N{KELVIN SIGN}": "k",
    "日本": "",
}
VALID_INTEGER_CASES = {
    "34": 34,
    "34.5": 34,
    "-3.7": -3,
    ".5": 0,
    "5.": 5,
    "+7": 7,
    "3.4E1": 34,
    "\xa0\t7\n": 7,
    "9007199254740993": 2**53 + 1,
    "9223372036854775807.9": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "34." + "9" * 60: 34,
    "0" * 50 + "12": 12,
    "0e99999999999999": 0,
    "1e-99999999999999": 0,
}
INVALID_INTEGER_CASES = [
    "9223372036854775808",
    "1e30",
    "1e99999999999",
    "inf",
    "nan",
    "",
    "2,019",
    "1_000",
    "1 2",
    "--1",
]
INVALID_INTEGER_CASES += ["1e", "34d", "0x1A", "True", "٣٤", ".", None]


def apply_column_function(spark, function, values, dtype="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"cell {dtype}")
    return [value for (value,) in df.select(function(F.col("cell"))).collect()]


@pytest.mark.parametrize(("header", "name"), COLUMN_NAME_CASES.items())
def test_clean_name(header, name):
    assert clean_name(header) == name


@given(st.text())
@settings(deadline=None, database=None)
def test_clean_name_matches_reference_and_is_idempotent(header):
    assert clean_name(header) == by_hand.name(header) == clean_name(clean_name(header))


def test_raw_label_normalizes_text_and_maps_null_tokens_to_null(spark):
    expected = [name or None for name in COLUMN_NAME_CASES.values()] + [
        None,
        None,
        "na",
    ]
    assert (
        apply_column_function(
            spark, raw_label, [*COLUMN_NAME_CASES, None, "NA", " NA "]
        )
        == expected
    )


def test_null_or_empty_headers_get_placeholder_names(spark):
    header_rows = [[None, "Sexo", "", " ", "NA"], None, []]
    expected = [["unnamed_0", "sexo", "unnamed_2", "", "na"], None, []]
    assert (
        apply_column_function(spark, column_names, header_rows, "array<string>")
        == expected
    )


def test_whitespace_characters_match_python_isspace():
    assert set(WHITE_SPACE) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }


def test_clean_text_matches_null_tokens_before_trimming(spark):
    base_values = [
        "",
        "a",
        "NA",
        "a  b",
        "é",
        "à",
        "~x",
        "\x00",
        "\N{ZERO WIDTH SPACE}",
        "👶",
    ]
    padded = [
        value
        for base in base_values
        for space in WHITE_SPACE
        for value in (space + base, base + space * 2)
    ]
    values = [None, *NULL_TOKENS, *base_values, *padded]
    assert apply_column_function(spark, clean_text, values) == list(
        map(by_hand.text, values)
    )


def test_to_integer_truncates_toward_zero_or_returns_null(spark):
    assert apply_column_function(
        spark, to_integer, [*VALID_INTEGER_CASES, *INVALID_INTEGER_CASES]
    ) == [*VALID_INTEGER_CASES.values()] + [None] * len(INVALID_INTEGER_CASES)


def test_numeric_parsing_matches_exact_arithmetic_on_random_input(spark):
    rng = Random(1)

    def random_digits() -> str:
        return "".join(rng.choices("00199", k=rng.choice([0, 1, 2, 5, 18, 19, 25])))

    signs = ["", "", "-", "+"]
    points = ["", ".", "."]
    exponents = ["", "", "e0", "E+3", "e-2", "e18", "e-19", "e"]
    values = [
        rng.choice(signs)
        + random_digits()
        + rng.choice(points)
        + random_digits()
        + rng.choice(exponents)
        for _ in range(3000)
    ]
    assert apply_column_function(spark, to_integer, values) == list(
        map(by_hand.integer, values)
    )
    numbers = [value for value in values if by_hand.number(value) is not None]
    assert apply_column_function(spark, has_fraction, numbers) == [
        by_hand.number(value).denominator > 1 for value in numbers
    ]


def test_floats_are_cast_to_integers_only_when_lossless(spark):
    valid = [3.0, -0.0, -(2.0**63)]
    missing = [None, NAN]
    invalid = [3.5, INF, -INF, 2.0**63]
    assert (
        apply_column_function(spark, exact_integer, valid + missing + invalid, "double")
        == [3, 0, -(2**63)] + [None] * 6
    )
    assert (
        apply_column_function(
            spark, resists_integer, valid + missing + invalid, "double"
        )
        == [False] * 5 + [True] * 4
    )


def test_birth_date_parses_valid_dates_in_three_formats(spark):
    values = [
        "2023-03-01 tarde",
        "1/3/2023",
        "44986",
        None,
        *map(str.strip, CELLS["fecha_nacimiento"]),
    ]
    dates = apply_column_function(spark, birth_date, values)
    assert (
        dates == list(map(by_hand.birth_date, values))
        and dates[:3] == [date(2023, 3, 1)] * 3
    )


def test_blank_ingest_date_defaults_to_today():
    assert resolve_ingest_date(None) == resolve_ingest_date(" \t") == date.today()
    assert (
        resolve_ingest_date(" 2024-02-29\n")
        == resolve_ingest_date(date(2024, 2, 29))
        == date(2024, 2, 29)
    )


@pytest.mark.parametrize(
    "typed", ["2023-02-29", "2024-1-5", "20240105", "../2024-01-05", "hoy"]
)
def test_ingest_date_must_be_valid_iso_date(typed):
    with pytest.raises(ValueError):
        resolve_ingest_date(typed)
