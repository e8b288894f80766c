"""Parse one sheet of an XLSX file (ECMA-376) into string cell values. All further processing happens in Spark."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
_CHUNK_BYTES = 16_384

# Number format IDs that the standard predefines as dates or times.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


def _related_parts(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts that `part` references, keyed by both relationship ID and type ('styles', 'sharedStrings')."""
    directory, name = posixpath.split(part)
    parts = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of date-formatted styles, as strings to match a cell's style attribute."""
    format_codes = {
        item.get("numFmtId"): item.get("formatCode", "")
        for item in styles.iterfind("{*}numFmts/*")
    }

    def is_date_format(format_id: str) -> bool:
        if format_id in format_codes:
            return bool(
                re.search(
                    "[dmyhs]",
                    _FORMAT_LITERALS.sub("", format_codes[format_id]),
                    re.IGNORECASE,
                )
            )
        return int(format_id) in _BUILT_IN_DATE_FORMATS

    format_ids = [
        style.get("numFmtId", "0") for style in styles.iterfind("{*}cellXfs/*")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format(format_id)
    }


def _parse_string_item(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return item[0].text or ""
    return "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


class _ColumnIndexes(dict):
    """A cache mapping column letters to zero-based column indices."""

    def __missing__(self, letters: str) -> int:
        number = 0
        for letter in letters:
            number = number * 26 + ord(letter) - ord("A") + 1
        if not 0 < number <= MAX_COLUMNS:
            raise ValueError(f"no such column: {letters}")
        return self.setdefault(letters, number - 1)


class Workbook:
    """An XLSX reader. Errors from a corrupt archive, malformed XML or an invalid cell value propagate unchanged."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = _related_parts(self._archive, "")["officeDocument"]
        self._parts = _related_parts(self._archive, main_part)
        self._book = ElementTree.fromstring(self._archive.read(main_part))
        self._strings = [
            _parse_string_item(item) for item in self._optional_part("sharedStrings")
        ]
        self._date_styles = _date_styles(self._optional_part("styles"))
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true") for item in self._book
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        namespace = self._book.tag.removesuffix("workbook")
        self._rows_tag, self._value_tag, self._inline_tag = (
            namespace + tag for tag in ("sheetData", "v", "is")
        )
        self._column_nos = _ColumnIndexes()

    def rows(self, sheet_name: str) -> list[list[str | None]]:
        """Return the sheet's rows, omitting trailing rows and cells that have no value."""
        rows, row_number = [], 0
        for element in self._row_elements(sheet_name):
            row_number = int(element.get("r", row_number + 1))
            if not 0 < row_number <= MAX_ROWS:
                raise ValueError(f"no such row: {row_number}")
            if values := self._texts(element):
                rows += [[]] * (row_number - len(rows))
                rows[row_number - 1] = values
        return rows

    def _row_elements(self, sheet_name: str) -> Iterator[ElementTree.Element]:
        """Parse the sheet in chunks and yield completed rows, to avoid holding the full XML tree in memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(self._sheet_part(sheet_name)) as xml:
            while chunk := xml.read(_CHUNK_BYTES):
                parser.feed(chunk)
                rows = next(document.iter(self._rows_tag), [])
                yield from rows[:-1]
                del rows[:-1]
        parser.close()
        yield from next(document.iter(self._rows_tag), [])

    def _optional_part(self, part_type: str) -> ElementTree.Element:
        if self._parts.get(part_type) in self._archive.namelist():
            return ElementTree.fromstring(self._archive.read(self._parts[part_type]))
        return ElementTree.Element(part_type)

    def _sheet_part(self, sheet_name: str) -> str:
        for sheet in self._book.iterfind("{*}sheets/*"):
            for attribute, rel_id in sheet.items():
                if sheet.get("name") == sheet_name and attribute.endswith("}id"):
                    return self._parts[rel_id]
        raise LookupError(f"no sheet named {sheet_name!r}")

    def _texts(self, row: ElementTree.Element) -> list[str | None]:
        values, column_index = {}, -1
        for cell in row:
            address = cell.get("r")
            column_index = (
                self._column_nos[address.rstrip("0123456789")]
                if address
                else column_index + 1
            )
            if (text := self._text(cell)) is not None:
                values[column_index] = text
        return list(map(values.get, range(max(values, default=-1) + 1)))

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline = cell.find(self._inline_tag)
            return None if inline is None else _parse_string_item(inline)
        raw_value = cell.findtext(self._value_tag)
        if not raw_value:
            return raw_value if cell_type == "str" else None
        if cell_type == "n":
            return (
                self._moment(raw_value)
                if cell.get("s", "0") in self._date_styles
                else raw_value
            )
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "d":
            return (
                datetime.fromisoformat(raw_value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        return str(raw_value == "1") if cell_type == "b" else raw_value

    def _moment(self, serial_date: str) -> str:
        """Convert an Excel serial date to a timestamp string, or return it unchanged if invalid or out of range."""
        try:
            return (
                self._day_zero + timedelta(seconds=round(float(serial_date) * 86_400))
            ).isoformat(" ")
        except (OverflowError, ValueError):
            return serial_date
