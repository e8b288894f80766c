"""Unoptimized pure-Python reference implementation of the register's rules. Shares no logic with the library."""

import html
import io
import math
import re
import string
import unicodedata
import zipfile
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from fractions import Fraction
from functools import cache

from storkline.functions.text import NULL_TOKENS
from storkline.register import BIRTHS, MEASURES, TEXT_COLUMNS
from tests.support import read_table_rows


def text(cell: str | None) -> str | None:
    return None if cell is None or cell in NULL_TOKENS else cell.strip() or None


def number(cell: str | None) -> Fraction | None:
    cleaned = text(cell)
    if cleaned is None or not set(cleaned) <= set("0123456789+-.eE"):
        return None
    try:
        return Fraction(cleaned)
    except ValueError:
        return None


def integer(cell: str | None) -> int | None:
    value = number(cell)
    return int(value) if value is not None and -(2**63) <= int(value) < 2**63 else None


@cache
def name(typed: str) -> str:
    normalized = ""
    for char in unicodedata.normalize("NFKD", typed.lower()):
        if char in string.ascii_lowercase + string.digits:
            normalized += char
        elif char.isspace() or char == "_":
            normalized += " "
    return "_".join(normalized.split())


def label(cleaned: str | None) -> str | None:
    return name(cleaned or "") or None


def birth_date(cleaned: str | None) -> date | None:
    date_text = cleaned or ""
    try:
        if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", date_text.split(" ")[0]):
            parsed = date.fromisoformat(date_text[:10])
        elif re.fullmatch("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", date_text):
            parsed = date(*map(int, reversed(date_text.split("/"))))
        elif re.fullmatch("[0-9]{5}", date_text):
            parsed = date(1899, 12, 30) + timedelta(int(date_text))
        else:
            return None
    except ValueError:
        return None
    return parsed if 1900 <= parsed.year <= 2099 else None


def parse_run_date(request: dict) -> date | None:
    date_text = (request["ingest_date_text"] or "").strip()
    if not date_text:
        return request["requested_at"].date()
    try:
        return (
            date.fromisoformat(date_text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", date_text)
            else None
        )
    except ValueError:
        return None


def within(value, low, high) -> bool:
    return value is not None and low <= value <= high


@cache
def cleaned_rows(data_dir: str) -> list[dict]:
    rows = read_table_rows(data_dir, "birth_rows")
    for row in rows:
        row |= {
            column: (integer if column in BIRTHS.integers else text)(row[column])
            for column in TEXT_COLUMNS
        }
        row |= {
            column: None for column in MEASURES if not math.isfinite(row[column] or 0)
        }
    return rows


@cache
def current_births(data_dir: str) -> list[dict]:
    """Return the latest valid record per birth, with `residence` set to the matching municipality row or None."""
    municipalities, births = {}, {}
    for municipality in read_table_rows(data_dir, "municipalities"):
        key = label(text(municipality["municipality_name"]))
        municipalities[key] = (
            None if key is None or key in municipalities else municipality
        )
    for row in sorted(
        cleaned_rows(data_dir), key=lambda row: (row["ingest_date"], row["row_id"])
    ):
        if all(
            row[rule.column] is None or within(row[rule.column], rule.low, rule.high)
            for rule in BIRTHS.ranges
        ):
            birth_key = (
                ("row", row["row_id"])
                if row["numero_certificado"] is None
                else row["numero_certificado"]
            )
            births[birth_key] = row | {
                "residence": municipalities.get(label(row["municipio_residencia"]))
            }
    return list(births.values())


def csv_grid(content: str) -> list[list[str]] | None:
    """Parse CSV text into records, one character at a time. Return None if it is empty or malformed."""
    records, fields, state = [], [""], "line start"
    for char in content.removeprefix("\ufeff") + "\n":
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1] += char
            state = "quoted"
        elif char == ",":
            fields.append("")
            state = "field start"
        elif char in "\r\n":
            if state != "line start":
                records.append(fields)
            fields, state = [""], "line start"
        elif state == "closed":
            return None
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1] += char
            state = "plain"
    return records if state != "quoted" and len(set(map(len, records))) == 1 else None


def workbook_grid(content: bytes) -> list[list[str | None]] | None:
    """Return the 'Nacimientos' sheet's cells, or None if unreadable. Supports only the XLSX subset used in tests."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {
        path.rsplit("/")[-1]: archive.read(path).decode() for path in archive.namelist()
    }
    sheet = re.search('name="Nacimientos"[^>]*r:id="(.*?)"', parts["workbook.xml"])
    if sheet is None:
        return None
    target = re.search(
        f'Id="{sheet[1]}"[^>]*Target="[^"]*/(.*?)"', parts["workbook.xml.rels"]
    )[1]

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<.*?>", "", xml))

    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("sharedStrings.xml", "")
    )
    cells = {}
    for letters, row, attrs, body in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.+?)</c>', parts[target]
    ):
        value = extract_text(
            shared_strings[int(extract_text(body))] if 't="s"' in attrs else body
        )
        if 's="1"' in attrs and "t=" not in attrs:
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86_400))
            )
        cells[
            int(row) - 1,
            sum((ord(char) - 64) * 26**i for i, char in enumerate(letters[::-1])) - 1,
        ] = value
    if not cells:
        return None
    height, width = (max(positions) + 1 for positions in zip(*cells))
    return [
        [cells.get((row, column)) for column in range(width)] for row in range(height)
    ]


@dataclass
class Sheet:
    """A parsed file: its named columns as (position, name, raw cells) and its data row count."""

    columns: list[tuple[int, str, list]] | None
    row_count: int | None

    @classmethod
    def of(cls, content: bytes | str) -> "Sheet":
        grid = csv_grid(content) if isinstance(content, str) else workbook_grid(content)
        if grid is None:
            return cls(None, None)
        columns = [
            (i, name(header or "unnamed"), cells)
            for i, (header, *cells) in enumerate(zip(*grid))
        ]
        return cls(
            [column for column in columns if not column[1].startswith("unnamed")],
            len(grid) - 1,
        )

    @property
    def names(self) -> list[str]:
        return [column_name for _, column_name, _ in self.columns]

    @property
    def missing(self) -> list[str]:
        return [column for column in BIRTHS.required if column not in self.names]

    @property
    def rows(self) -> list[dict]:
        return [
            {
                column: (integer if column in BIRTHS.integers else text)(cells[i])
                for _, column, cells in self.columns
            }
            for i in range(self.row_count)
        ]

    def violations(self, rule) -> int | None:
        if self.names.count(rule.column) != 1:
            return None
        values = [row[rule.column] for row in self.rows]
        return sum(
            value is not None and not within(value, rule.low, rule.high)
            for value in values
        )

    @property
    def verdict(self) -> str:
        if self.columns is None:
            return "unreadable"
        if len(set(self.names)) < len(self.names):
            return "duplicate_header"
        for _, column, cells in self.columns:
            numbers = [
                number(cell)
                for cell in cells
                if text(cell) and column in BIRTHS.integers
            ]
            if None not in numbers and any(value.denominator > 1 for value in numbers):
                return "fractional"
        if self.missing:
            return "missing_columns"
        return next(
            (rule.name for rule in BIRTHS.ranges if self.violations(rule)), "ok"
        )


@cache
def sheets(data_dir: str, table: str) -> list[tuple[dict, Sheet]]:
    return [
        (file, Sheet.of(file["content"])) for file in read_table_rows(data_dir, table)
    ]


def find_components(nodes, edges) -> list[set]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
