"""Tests for the silver jobs across reruns, rejected input and interrupted runs."""

import os

import duckdb
import pytest

from storkline.errors import ContractViolation, MissingInput
from storkline.gold.births import get_current_births
from storkline.jobs import silver_files
from storkline.jobs.ingest import ingest_file, publish_landed, read_published_sheet
from storkline.jobs.landing import land_file, resume_landing
from storkline.jobs.silver_rows import (
    backfill,
    publish_plain_parquet,
    publish_with_quarantine,
    publish_deduplicated,
)
from storkline.operators.conform import conform
from storkline.sources.listing import list_zones
from storkline.storage.filesystem import Location
from storkline.storage.table import Table
from storkline.warehouse.load import load_catalog_table
from tests.support import (
    INVALID_ROW,
    DAY_1,
    DAY_2,
    DAY_3,
    VALID_CELLS,
    GOOD_ROW,
    HEADERS,
    NOON,
    Stopped,
    assert_rows_equal,
    birth,
    csv_text,
    make_dataframe,
    workbook,
    write_births,
)


@pytest.fixture
def silver(tmp_path):
    return str(tmp_path / "silver")


def read_published_table(spark, path, *columns):
    return Table.open(spark, path).read().select(*columns)


def make_csv_export(file_id, dataset_id, *rows, headers=HEADERS):
    metadata = {
        "file_id": file_id,
        "dataset_id": dataset_id,
        "ingest_date": DAY_1,
        "received_at": NOON,
    }
    return metadata | {"content": csv_text(headers, *rows)}


def test_workbook_is_ingested_to_silver_and_not_overwritten_by_invalid_file(
    spark, tmp_path, silver, stop_before_commit
):
    source = tmp_path / "registro.xlsx"
    raw_dir = str(tmp_path / "raw")
    source.write_bytes(
        workbook(
            ["Peso (g)", None, *HEADERS],
            [" 3200 ", "x", *GOOD_ROW],
            [],
            ["N/A", None, 2024],
        )
    )
    stop_before_commit(f"{silver}/_commits")
    with pytest.raises(Stopped):
        ingest_file(spark, str(source), raw_dir, silver, DAY_1)

    source.write_bytes(workbook(HEADERS, INVALID_ROW))
    profile = ingest_file(spark, str(source), raw_dir, silver, DAY_1)
    assert (profile.row_count, profile.column_count) == (3, 8)
    with pytest.raises(ContractViolation, match="edad_madre_range"):
        ingest_file(spark, str(source), raw_dir, silver, DAY_1, force=True)

    sheet_df = read_published_sheet(spark, silver, DAY_1)
    assert sheet_df.columns == profile.column_names and sheet_df.columns[:2] == [
        "peso_g",
        "ano",
    ]
    assert sheet_df.collect() == [
        ("3200", *GOOD_ROW),
        (None,) * 8,
        (None, 2024, *[None] * 6),
    ]
    with pytest.raises(MissingInput):
        publish_landed(spark, raw_dir, silver, DAY_1, source_name="otro.xlsx")


def test_publish_overwrites_only_target_partition_and_reports_rejections(
    spark, tmp_path, silver
):
    def publish(day, **rows):
        (partition_dir := tmp_path / f"ingest_date={day}").mkdir(exist_ok=True)
        (partition_dir / "_SUCCESS").touch()
        for name, row in rows.items():
            (partition_dir / f"{name}.xlsx").write_bytes(
                workbook([*HEADERS, "Nota"], [*row, name])
            )
        return silver_files.publish_workbooks(spark, str(tmp_path), silver, day)

    publish(DAY_1, one=GOOD_ROW)
    publish(DAY_2, two=GOOD_ROW)
    validation_df = publish(DAY_2, two=INVALID_ROW, three=GOOD_ROW)
    assert_rows_equal(validation_df.select("verdict"), [("edad_madre_range",), ("ok",)])
    assert_rows_equal(
        read_published_table(spark, silver, "ingest_date", "nota"),
        [(DAY_1, "one"), (DAY_2, "three")],
    )
    assert silver_files.validation_log(spark, silver).current().count() == 3
    with pytest.raises(MissingInput):
        silver_files.publish_workbooks(spark, str(tmp_path), silver, DAY_3)


def test_redeliveries_apply_to_a_published_table(spark, silver):
    initial_files = [
        make_csv_export(10 + dataset_id, dataset_id, GOOD_ROW)
        for dataset_id in range(5)
    ]
    silver_files.republish(make_dataframe(spark, "csv_exports", initial_files), silver)
    longer = make_csv_export(20, 0, GOOD_ROW, GOOD_ROW)
    invalid = make_csv_export(21, 1, INVALID_ROW)
    empty = make_csv_export(22, 2)
    stale = make_csv_export(1, 3, GOOD_ROW)
    report_df = silver_files.republish(
        make_dataframe(spark, "csv_exports", [longer, invalid, empty, stale]), silver
    )

    assert_rows_equal(
        report_df.select("published_file_id", "row_count"),
        [(20, 2), (11, 1), (22, 0), (13, 1)],
    )
    assert_rows_equal(
        read_published_table(spark, silver, "_dataset_id", "_file_id"),
        [(0, 20), (0, 20), (1, 11), (3, 13), (4, 14)],
    )


def test_combine_columns_keeps_every_header_of_wide_files(spark, silver):
    extra_columns = [f"c{i}" for i in range(600)]
    files = [
        make_csv_export(
            1,
            1,
            [*GOOD_ROW, "a", *extra_columns],
            headers=[*HEADERS, "Sala", *extra_columns],
        ),
        make_csv_export(
            2,
            1,
            ["c", "d", "e", "f", *GOOD_ROW],
            headers=["Row No", "SALA", "File ID", "Ingest Date", *HEADERS],
        ),
    ]
    for batch in (
        files,
        [make_csv_export(3, 1, [*GOOD_ROW, "g"], headers=[*HEADERS, "Rara"])],
    ):
        silver_files.combine_columns(
            make_dataframe(spark, "csv_exports", batch), silver
        )
    assert set(extra_columns) < set(read_published_table(spark, silver, "*").columns)
    assert_rows_equal(
        read_published_table(
            spark,
            silver,
            "_file_id",
            "_row_no",
            "c599",
            "sala",
            "row_no",
            "file_id",
            "ingest_date_",
            "rara",
        ),
        [
            (1, 1, "c599", "a", *[None] * 4),
            (2, 1, None, "d", "c", "e", "f", None),
            (3, 1, *[None] * 5, "g"),
        ],
    )


def test_warehouse_table_schema_evolves_with_new_columns(spark, silver):
    for file_id, (day, header) in enumerate([(DAY_1, "Sala"), (DAY_2, "Cama")]):
        file = make_csv_export(
            file_id, 1, [*GOOD_ROW, "x"], headers=[*HEADERS, header]
        ) | {"ingest_date": day}
        silver_files.publish_csv(make_dataframe(spark, "csv_exports", [file]), silver)
        load_catalog_table(Table.open(spark, silver), "growing_births", [day])
    loaded_df = spark.table("growing_births").select("ingest_date", "sala", "cama")
    assert_rows_equal(loaded_df, [(DAY_1, "x", None), (DAY_2, None, "x")])


def test_partial_landing_of_standalone_files_is_resumed_and_fully_published(
    spark, tmp_path, silver
):
    def make_workbook(note):
        return workbook([*HEADERS, "Nota"], [*GOOD_ROW, note])

    raw_dir = tmp_path / "raw"
    names = ["a.xlsx", "_b.xlsx"]
    for day, entries in {
        DAY_1: ["a.xlsx", ".c.xlsx", "_SUCCESS"],
        DAY_2: ["a.xlsx", "unasked.xlsx"],
    }.items():
        (partition_dir := raw_dir / f"ingest_date={day}").mkdir(parents=True)
        for name in entries:
            (partition_dir / name).write_bytes(make_workbook(f"loose {name}"))
    (raw_dir / f"ingest_date={DAY_1}" / "empty.xlsx").touch()
    sources = [
        {
            "source_path": name,
            "modified_at": NOON,
            "content": make_workbook(f"new {name}"),
        }
        for name in names
    ]
    requests = [
        {
            "request_id": i,
            "dataset_id": 1,
            "requested_at": NOON,
            "ingest_date_text": str(day),
            "source_path": name,
        }
        for i, (day, name) in enumerate(
            [(DAY_1, "a.xlsx"), (DAY_1, "_b.xlsx"), (DAY_2, "a.xlsx")]
        )
    ]
    listing_df = list_zones(
        spark.sql(
            "select 1L dataset_id, 'raw' layer, :uri uri", {"uri": raw_dir.as_uri()}
        )
    )
    resume_landing(
        make_dataframe(spark, "run_requests", requests),
        make_dataframe(spark, "workbooks", sources),
        listing_df,
        str(raw_dir),
    )

    (tmp_path / "_d.xlsx").write_bytes(make_workbook("new _d.xlsx"))
    statuses = [
        land_file(spark, str(tmp_path / name), str(raw_dir), DAY_1, 1)
        for name in ("a.xlsx", "_d.xlsx")
    ]
    assert statuses == ["skipped", "landed"]
    validation_dfs = [
        silver_files.publish_workbooks(spark, str(raw_dir), silver, day)
        for day in (DAY_1, DAY_2)
    ]
    assert_rows_equal(
        validation_dfs[0].groupBy("verdict").count(), [("ok", 4), ("unreadable", 1)]
    )
    first_day_rows = [
        (DAY_1, note)
        for note in ("loose a.xlsx", "loose .c.xlsx", "new _b.xlsx", "new _d.xlsx")
    ]
    assert_rows_equal(
        read_published_table(spark, silver, "ingest_date", "nota"),
        [*first_day_rows, (DAY_2, "new a.xlsx")],
    )


def test_plain_parquet_readers_see_current_rows_after_reruns_rejections_and_crashes(
    spark, silver, monkeypatch
):
    def publish(weight, *extra_rows):
        rows = [
            birth(1, peso_gramos=weight),
            birth(2, peso_gramos=weight, ingest_date=DAY_2),
            *extra_rows,
        ]
        publish_plain_parquet(make_dataframe(spark, "birth_rows", rows), silver)

    def assert_published(*expected):
        assert_rows_equal(
            spark.read.parquet(silver).select("ingest_date", "peso_gramos"), expected
        )
        assert_rows_equal(
            duckdb.sql(
                f"SELECT ingest_date, peso_gramos FROM '{silver}/**/*.parquet'"
            ).fetchall(),
            expected,
        )
        assert all(
            os.path.exists(f"{silver}/ingest_date={day}/_SUCCESS")
            for day, _ in expected
        )

    def simulate_crash(*_):
        raise Stopped

    publish(3000.0)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "create_text", simulate_crash)
        publish(3100.0)
    assert_published((DAY_1, 3000.0), (DAY_2, 3000.0))
    publish(3200.0, birth(3, ano="1999"))
    assert_published((DAY_1, 3000.0), (DAY_2, 3200.0))


def test_backfill_of_mixed_dates_writes_one_file_per_partition(spark, tmp_path, silver):
    rows = [birth(n, ingest_date=DAY_1.replace(day=1 + n % 12)) for n in range(600)]
    make_dataframe(spark, "birth_rows", rows).repartition(8).write.parquet(
        f"{tmp_path}/raw"
    )
    backfill(spark, f"{tmp_path}/raw", silver)
    assert len(read_published_table(spark, silver, "row_id").inputFiles()) == 12


def test_duplicate_workbook_and_blank_rows_do_not_inflate_birth_count(
    spark, tmp_path, silver
):
    content = workbook(
        [*HEADERS, "Número Certificado"],
        [*GOOD_ROW, 7],
        [],
        GOOD_ROW,
        GOOD_ROW,
        [*GOOD_ROW, 7],
    )
    files_df = make_dataframe(
        spark,
        "workbooks",
        [{"source_path": path, "content": content} for path in ("/a", "/copy of a")],
    )
    files_df.write.parquet(f"{tmp_path}/raw.parquet")
    silver_files.publish_workbooks(spark, f"{tmp_path}/raw.parquet", silver, DAY_1)
    assert (
        read_published_table(spark, silver, "ano").count(),
        get_current_births(Table.open(spark, silver)).count(),
    ) == (10, 3)


def test_only_unambiguous_header_typos_are_repaired(spark, silver):
    def make_renamed_export(file_id, old_header, *new_headers):
        cells = VALID_CELLS | dict.fromkeys(new_headers, VALID_CELLS[old_header])
        del cells[old_header]
        return make_csv_export(file_id, 1, cells.values(), headers=cells)

    repairable = make_renamed_export(1, "Edad Madre", "EDAD-MADRE")
    dissimilar = make_renamed_export(2, " Año ", "No")
    ambiguous = make_renamed_export(3, "Edad Madre", "Edad adre")
    conflicting = make_renamed_export(4, "Edad Madre", "Edad Madr", "Eda Madre")
    silver_files.publish_csv(
        make_dataframe(
            spark, "csv_exports", [repairable, dissimilar, ambiguous, conflicting]
        ),
        silver,
        repair=True,
    )
    assert_rows_equal(
        read_published_table(spark, silver, "_file_id", "edad_madre"), [(1, 30)]
    )


def test_unreadable_workbooks_are_listed_with_the_reason(spark, silver):
    files = [
        {"source_path": "/a", "content": workbook(["h"], [1])},
        {"source_path": "/b", "content": workbook()},
    ]
    assert_rows_equal(
        silver_files.unpack_workbooks(
            make_dataframe(spark, "workbooks", files), silver
        ),
        [("/a", 1, 0, "h", "1")],
    )
    assert_rows_equal(
        read_published_table(spark, silver, "*"), [("/b", "the sheet is empty")]
    )


def test_rejected_partition_keeps_previous_output(spark, tmp_path, silver):
    backfill(
        spark,
        write_births(tmp_path / "first", birth(1), birth(2, ingest_date=DAY_3)),
        silver,
        DAY_1,
    )
    second_input = write_births(
        tmp_path / "second", birth(3), birth(4, ano="1999"), birth(5, ingest_date=DAY_2)
    )
    validation_df = backfill(spark, second_input, silver)

    assert_rows_equal(
        validation_df.select("ingest_date", "verdict"),
        [(DAY_1, "ano_range"), (DAY_2, "ok")],
    )
    assert_rows_equal(read_published_table(spark, silver, "row_id"), [(1,), (5,)])
    profiles_df = (
        Table.open(spark, silver)
        .log()
        .select("ingest_date", "row_count", "column_count")
    )
    assert_rows_equal(profiles_df, [(DAY_1, 1, 23), (DAY_2, 1, 23)])


def test_backfill_raises_and_writes_nothing_on_missing_input_or_columns(
    spark, tmp_path, silver
):
    with pytest.raises(MissingInput):
        backfill(spark, str(tmp_path / "absent"), silver)
    with pytest.raises(MissingInput, match=str(DAY_2)):
        backfill(spark, write_births(tmp_path / "raw", birth(1)), silver, DAY_2)
    make_dataframe(spark, "birth_rows", [birth(1, ano="1")]).drop(
        "sexo", "edad_padre"
    ).write.parquet(f"{tmp_path}/narrow")
    with pytest.raises(ContractViolation, match="sexo, edad_padre"):
        backfill(spark, f"{tmp_path}/narrow", silver)
    assert not os.path.exists(silver)


def test_correcting_raw_rows_clears_quarantine(spark, tmp_path, silver):
    def run(name, age):
        raw_dir = write_births(tmp_path / name, birth(1), birth(2, edad_madre=age))
        return publish_with_quarantine(
            spark, raw_dir, silver, str(tmp_path / "quarantine")
        )

    assert_rows_equal(
        run("typo", "230 ")[1].read().select("row_id", "raw.edad_madre"), [(2, "230 ")]
    )
    silver_table, quarantine_table = run("mended", "23")
    assert_rows_equal(
        silver_table.read().select("row_id", "edad_madre"), [(1, 30), (2, 23)]
    )
    assert quarantine_table.read().isEmpty()


def test_deduplication_preserves_all_columns_of_retained_row(spark, silver):
    raw_df = make_dataframe(
        spark,
        "birth_rows",
        [birth(2), birth(1, numero_certificado=2, ingest_date=DAY_2, ano="2023.0")],
    )
    retained_row = publish_deduplicated(raw_df, silver).first().asDict()
    assert retained_row == conform(raw_df).first().asDict() | {
        "copies": 2,
        "last_ingest_date": DAY_2,
    }
