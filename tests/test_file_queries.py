"""Tests for workbook and CSV queries, compared with a pure Python reference implementation."""

import re
from collections import Counter, defaultdict

from storkline.register import BIRTHS, REGISTER_COLUMNS
from tests import by_hand
from tests.by_hand import sheets
from tests.support import assert_rows_equal, parametrize_queries, read_table_rows


def _get_valid_sheets(data_dir, table):
    return [
        (file, sheet)
        for file, sheet in sheets(data_dir, table)
        if sheet.verdict == "ok"
    ]


def test_edge_case_files_cover_every_validation_status(awkward_dir):
    statuses = {
        sheet.verdict
        for table in ("workbooks", "csv_exports")
        for _, sheet in sheets(awkward_dir, table)
    }
    assert len(statuses) == 7


@parametrize_queries("workbook_sheet_scan")
def test_sheet_scan_returns_cell_values_unchanged(result, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "workbooks"):
        headers, *rows = by_hand.workbook_grid(file["content"]) or [[]]
        expected += [
            (file["source_path"], row_no, column_no, headers[column_no], cell)
            for row_no, row in enumerate(rows, 1)
            for column_no, cell in enumerate(row)
            if cell is not None
        ]
    assert_rows_equal(result.rows, expected)


@parametrize_queries("silver_run_report")
def test_run_report_has_status_and_profile_for_every_workbook(result, data_dir):
    def get_profile(sheet):
        if sheet.verdict == "unreadable":
            return [None] * 6
        return [
            sheet.row_count,
            len(sheet.names),
            sheet.names,
            sheet.missing,
            *map(sheet.violations, BIRTHS.ranges),
        ]

    workbooks = sheets(data_dir, "workbooks")
    assert_rows_equal(
        result.rows,
        [
            (file["source_path"], sheet.verdict, *get_profile(sheet))
            for file, sheet in workbooks
        ],
    )


@parametrize_queries("silver_publish_workbooks")
def test_publishes_all_rows_of_valid_workbooks(result, data_dir):
    expected = [
        (file["source_path"], row_no, *map(row.get, REGISTER_COLUMNS))
        for file, sheet in _get_valid_sheets(data_dir, "workbooks")
        for row_no, row in enumerate(sheet.rows, 1)
    ]
    assert_rows_equal(result.rows, expected)


@parametrize_queries("stream_workbooks_to_silver")
def test_streamed_workbooks_are_validated_independently(result, data_dir):
    expected = [
        (
            file["source_path"],
            file["modified_at"].date(),
            sheet.verdict,
            sheet.verdict == "ok" and sheet.row_count,
        )
        for file, sheet in sheets(data_dir, "workbooks")
    ]
    assert_rows_equal(result.rows, expected)


def _get_landed_sheets(data_dir):
    """Map each requested (dataset, date) to its sheets by file name. Byte-identical files share one sheet object."""
    by_content, files = {}, sheets(data_dir, "workbooks")
    by_path = {
        file["source_path"]: by_content.setdefault(file["content"], sheet)
        for file, sheet in files
    }
    landed = {}
    for request in sorted(
        read_table_rows(data_dir, "run_requests"),
        key=lambda r: (r["requested_at"], r["request_id"]),
    ):
        if ingest_date := by_hand.parse_run_date(request):
            files = landed.setdefault((request["dataset_id"], ingest_date), {})
            if request["source_path"] in by_path:
                files.setdefault(
                    request["source_path"].split("/")[-1],
                    by_path[request["source_path"]],
                )
    return landed


@parametrize_queries("source_to_silver")
def test_each_dataset_publishes_its_first_landed_source(result, data_dir):
    expected = []
    for partition, files in _get_landed_sheets(data_dir).items():
        sheet = files.get("Nacimientos.xlsx")
        status = sheet.verdict if sheet else "missing_raw"
        shape = (sheet.row_count, len(sheet.names)) if status == "ok" else (None, None)
        expected.append((*partition, len(files), status, *shape))
    assert_rows_equal(result.rows, expected)


@parametrize_queries("source_to_gold")
def test_gold_counts_deduplicate_births_across_published_workbooks(result, data_dir):
    births = {}
    for partition, files in sorted(
        _get_landed_sheets(data_dir).items(), key=lambda item: item[0][::-1]
    ):
        sheet = files.get("Nacimientos.xlsx")
        for row_no, row in enumerate(
            sheet.rows if sheet and sheet.verdict == "ok" else []
        ):
            dedup_key = by_hand.integer(row.get("numero_certificado")) or (
                id(sheet),
                row_no,
            )
            if any(value is not None for value in row.values()):
                births[dedup_key] = (
                    row["ano"],
                    row["periodo_de_reporte"],
                    by_hand.label(row["sexo"]),
                )

    counts = Counter(
        (grain, *group[:depth], *[None] * (3 - depth))
        for group in births.values()
        for depth, grain in enumerate(["total", "year", "period", "sex"])
    )
    assert_rows_equal(result.rows, [(*group, count) for group, count in counts.items()])


@parametrize_queries("silver_publish_csv")
def test_publishes_all_rows_of_valid_csv_exports(result, data_dir):
    expected = [
        (
            file["file_id"],
            row_no,
            file["dataset_id"],
            file["ingest_date"],
            *map(row.get, REGISTER_COLUMNS),
        )
        for file, sheet in _get_valid_sheets(data_dir, "csv_exports")
        for row_no, row in enumerate(sheet.rows, 1)
    ]
    assert_rows_equal(result.rows, expected)


@parametrize_queries("silver_passthrough_columns")
def test_passthrough_columns_are_readable_by_name(result, data_dir):
    expected = [
        (file_type, str(file[id_column]), row_no, name, value)
        for file_type, table, id_column in (
            ("workbook", "workbooks", "source_path"),
            ("csv", "csv_exports", "file_id"),
        )
        for file, sheet in _get_valid_sheets(data_dir, table)
        for row_no, row in enumerate(sheet.rows, 1)
        for name, value in row.items()
        if name and name not in REGISTER_COLUMNS and value is not None
    ]
    assert_rows_equal(result.rows, expected)


@parametrize_queries("silver_republish")
def test_latest_valid_file_overwrites_partition(result, data_dir):
    partitions = defaultdict(lambda: [0, 0, None, None, None])
    for file, sheet in sorted(
        sheets(data_dir, "csv_exports"),
        key=lambda s: (s[0]["received_at"], s[0]["file_id"]),
    ):
        state = partitions[file["dataset_id"], file["ingest_date"]]
        state[:3] = state[0] + 1, state[1] + (sheet.verdict != "ok"), sheet.verdict
        if sheet.verdict == "ok":
            state[3:] = file["file_id"], sheet.row_count
    assert_rows_equal(
        result.rows, [(*partition, *state) for partition, state in partitions.items()]
    )


@parametrize_queries("silver_schema_union")
def test_schema_union_reports_coverage_for_all_columns_of_valid_files(result, data_dir):
    valid_sheets = _get_valid_sheets(data_dir, "csv_exports")
    total_rows = sum(sheet.row_count for _, sheet in valid_sheets)
    dates_by_column = defaultdict(list)
    values_by_column = defaultdict(list)
    for file, sheet in valid_sheets:
        rows = sheet.rows
        for name in filter(None, sheet.names):
            dates_by_column[name].append(file["ingest_date"])
            values_by_column[name] += [row[name] for row in rows]

    expected = []
    for name, dates in dates_by_column.items():
        row_count = len(values_by_column[name])
        null_count = values_by_column[name].count(None)
        expected.append(
            (
                name,
                len(dates),
                min(dates),
                max(dates),
                row_count - null_count,
                null_count,
                total_rows - row_count,
            )
        )
    assert_rows_equal(result.rows, expected)


@parametrize_queries("column_type_inference")
def test_infers_narrowest_type_that_fits_all_values(result, data_dir):
    type_checks = {
        "empty": lambda text: False,
        "bigint": lambda text: re.fullmatch("[+-]?[0-9]+", text)
        and by_hand.integer(text) is not None,
        "double": lambda text: by_hand.number(text) is not None,
        "boolean": lambda text: text
        in ("true", "True", "TRUE", "false", "False", "FALSE"),
    }
    expected = []
    for file, sheet in sheets(data_dir, "csv_exports"):
        for position, name, cells in sheet.columns or []:
            values = list(filter(None, map(by_hand.text, cells)))
            inferred_type = next(
                (
                    dtype
                    for dtype, check in type_checks.items()
                    if all(map(check, values))
                ),
                "string",
            )
            expected.append(
                (file["file_id"], position, name, len(values), inferred_type)
            )
    assert_rows_equal(result.rows, expected)


@parametrize_queries("drop_placeholder_columns")
def test_counts_values_in_dropped_placeholder_columns(result, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "workbooks"):
        for position, (header, *cells) in enumerate(
            zip(*by_hand.workbook_grid(file["content"]) or [])
        ):
            non_null_count = sum(by_hand.text(cell) is not None for cell in cells)
            if non_null_count and by_hand.name(header or "unnamed").startswith(
                "unnamed"
            ):
                expected.append((file["source_path"], position, header, non_null_count))
    assert_rows_equal(result.rows, expected)


@parametrize_queries("silver_header_repair")
def test_header_repair_only_adds_missing_columns(result, data_dir):
    repairs = {row.file_id: row for row in result.rows}
    assert any(row.repaired_columns for row in result.rows)
    for file, sheet in sheets(data_dir, "csv_exports"):
        _, repaired_columns, status, row_count = repairs[file["file_id"]]
        assert row_count == sheet.row_count
        if repaired_columns:
            assert set(repaired_columns) <= set(REGISTER_COLUMNS) - set(sheet.names)
            assert status != "missing_columns" or set(sheet.missing) - set(
                repaired_columns
            )
        else:
            assert status == sheet.verdict
