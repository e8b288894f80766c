"""Tests for workbook and CSV parsing. The corrupt files are synthetic."""

from itertools import product

import pytest

from storkline.sources.sheets import BLOCK_ROWS, read_csv_texts, read_workbooks
from storkline.sources.xlsx import Workbook
from tests import by_hand
from tests.support import csv_text, build_xlsx, workbook


def read_first_row(cells: str, **parts) -> list:
    return Workbook(build_xlsx(f"<row>{cells}</row>", **parts)).rows("Nacimientos")[0]


def read_sheet_grids(spark, read, contents) -> list:
    """Reassemble each file's header and data rows from its blocks, with None for unreadable files."""
    grids = {}
    for block in (
        read(spark.createDataFrame(enumerate(contents), ["file", "content"]))
        .sort("first_row_no")
        .collect()
    ):
        grid = grids.setdefault(block.file, None if block.problem else [block.headers])
        if grid:
            assert block.first_row_no == len(grid) and len(block.rows) <= BLOCK_ROWS
            grid += block.rows
    return [grids[file_index] for file_index in range(len(contents))]


def test_all_cell_types_are_read_as_text():
    strings = "<si><t>a &amp; b</t></si><si><r><t>ri</t></r><r><t>co</t></r><rPh><t>hint</t></rPh></si>"
    cells = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="inlineStr"><is><t> x </t></is></c><c><v>3.40E1</v></c><c/>'
        '<c t="e"><v>#N/A</v></c><c t="b"><v>1</v></c><c t="str"><f>A1</f><v>sum</v></c><c s="0"/>'
    )
    assert read_first_row(cells, strings=strings) == [
        "a & b",
        "rico",
        " x ",
        "3.40E1",
        None,
        "#N/A",
        "True",
        "sum",
    ]


def test_only_date_formats_convert_numbers_to_dates():
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;días&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    cells = (
        "".join(f'<c s="{style}"><v>44986.5</v></c>' for style in range(4))
        + '<c s="1"><v>1e30</v></c>'
    )
    noon = "2023-03-01 12:00:00"
    assert read_first_row(cells, styles=styles) == [
        "44986.5",
        noon,
        noon,
        "44986.5",
        "1e30",
    ]
    assert (
        read_first_row(cells, styles=styles, book='<workbookPr date1904="1"/>')[1]
        == "2027-03-02 12:00:00"
    )


def test_sparse_cells_keep_positions_and_trailing_empty_rows_are_dropped():
    rows = '<row r="1"><c r="AA1"><v>1</v></c></row><row r="3"><c r="B3"><v>2</v></c></row><row r="9"><c r="A9"/></row>'
    assert Workbook(build_xlsx(rows)).rows("Nacimientos") == [
        [None] * 26 + ["1"],
        [],
        [None, "2"],
    ]


def test_corrupt_workbooks_are_reported_without_failing_the_batch(spark):
    valid = workbook(["a"], [1])
    corrupt = [
        b"",
        b"plain text",
        valid[:-40],
        workbook(),
        workbook(["a"], sheet_name="nacimientos"),
        build_xlsx("<row>"),
    ]
    corrupt += [
        build_xlsx('<row><c t="s"><v>5</v></c></row>'),
        build_xlsx('<row r="99999999999"><c><v>1</v></c></row>'),
    ]
    assert read_sheet_grids(spark, read_workbooks, [*corrupt, valid]) == [None] * len(
        corrupt
    ) + [[["a"], ["1"]]]


@pytest.mark.parametrize(
    ("read", "write"), [(read_workbooks, workbook), (read_csv_texts, csv_text)]
)
def test_no_rows_are_lost_or_duplicated_at_block_boundaries(spark, read, write):
    sizes = [0, BLOCK_ROWS - 1, BLOCK_ROWS, BLOCK_ROWS + 1, 2 * BLOCK_ROWS, 60_000]
    sheets = [[["n"], *[[str(i)] for i in range(size)]] for size in sizes]
    assert read_sheet_grids(spark, read, [write(*rows) for rows in sheets]) == sheets


def test_csv_parser_matches_reference_on_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\n\r', repeat=length)
    ]
    texts += [
        template.format(text)
        for text in texts[:200]
        for template in ("\ufeff{}", "\ufeff\ufeff{}", "{}\ufeff")
    ]
    assert read_sheet_grids(spark, read_csv_texts, texts) == list(
        map(by_hand.csv_grid, texts)
    )


def test_long_quoted_fields_and_wide_records_are_not_truncated(spark):
    texts = ['nota\n"' + 'a""\r\n,' * 100_000 + '"', csv_text(range(5000), range(5000))]
    assert read_sheet_grids(spark, read_csv_texts, texts) == list(
        map(by_hand.csv_grid, texts)
    )
