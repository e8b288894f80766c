"""Helpers for building small test inputs and comparing results."""

import io
import math
import zipfile
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storkline.plans.sql import load_sql
from storkline.sources.tables import SCHEMAS

DAY_1 = date(2024, 1, 5)
DAY_2 = date(2024, 2, 5)
DAY_3 = date(2024, 3, 5)
NOON = datetime(2024, 1, 5, 12)

# A synthetic worksheet row that satisfies the data contract.
VALID_CELLS = {
    " Año ": 2023,
    "Periodo de Reporte": 12,
    "SEXO": "FEMENINO",
    "Fecha Nacimiento": "2023-12-24",
    "Edad Madre": 30,
    "Municipio Residencia": "Villa Uno",
    "Edad Padre": 33,
}
HEADERS = list(VALID_CELLS)
GOOD_ROW = list(VALID_CELLS.values())
INVALID_ROW = list((VALID_CELLS | {"Edad Madre": 9}).values())

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_DOCUMENT_RELS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)


class QueryResult(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list[Row]


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def parametrize_queries(*names: str):
    """Parametrize a test so that its `result` fixture holds the output of each named query."""
    return pytest.mark.parametrize("query", names)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_dataframe(spark, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named register table's schema; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all register tables as Parquet; tables are empty unless rows are given."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_births(path: Path, *rows: dict) -> str:
    pq.write_table(make_arrow_table("birth_rows", rows), path)
    return str(path)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def birth(row_id: int, **cells) -> dict:
    """Build a synthetic raw birth row; `cells` overrides defaults that satisfy the contract."""
    ingest_metadata = {
        "extract_id": 1,
        "hospital_id": 1,
        "ingest_date": DAY_1,
        "received_at": NOON,
    }
    return (
        {
            "row_id": row_id,
            "numero_certificado": row_id,
            "ano": "2023",
            "edad_madre": "30",
        }
        | ingest_metadata
        | cells
    )


def build_xlsx(
    rows: str,
    sheet_name: str = "Nacimientos",
    strings: str = "",
    styles: str = "",
    book: str = "",
) -> bytes:
    """Build an XLSX file from the given XML fragments."""

    def render_relationships(**targets: str) -> str:
        items = "".join(
            f'<Relationship Id="{rel_type}1" Type="{_DOCUMENT_RELS_URI}/{rel_type}" Target="{target}"/>'
            for rel_type, target in targets.items()
        )
        return f"<Relationships {_PACKAGE_RELS_XMLNS}>{items}</Relationships>"

    sheets = (
        f'<sheets><sheet name="{sheet_name}" sheetId="7" r:id="worksheet1"/></sheets>'
    )
    parts = {
        "_rels/.rels": render_relationships(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": render_relationships(
            worksheet="/xl/worksheets/sheet1.xml",
            styles="styles.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_DOCUMENT_RELS_URI}">{book}{sheets}</workbook>',
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{strings}</sst>",
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def workbook(*rows: list, sheet_name: str = "Nacimientos") -> bytes:
    """Build an XLSX file from rows of up to 26 columns, omitting cells that are None."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, row: list) -> str:
        cells = "".join(
            render_cell(f"{chr(65 + column_index)}{row_number}", value)
            for column_index, value in enumerate(row)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return build_xlsx(
        "".join(render_row(row_number, row) for row_number, row in enumerate(rows, 1)),
        sheet_name,
    )


def csv_text(*rows: list) -> str:
    """Format rows as unquoted CSV."""
    return "".join(",".join(map(str, row)) + "\n" for row in rows)


def snapshot_files(folder) -> dict[str, bytes]:
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_sql(query)).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that `actual` and `expected` contain the same rows, ignoring order."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
