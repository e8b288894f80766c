"""Data quality queries that audit zones, deliveries, headers and cells."""

from pyspark.sql import DataFrame, SparkSession

from storkline.operators.conform import check_contract
from storkline.operators.places import match_places
from storkline.quality import (
    cells,
    deliveries,
    headers,
    profile,
    rules,
    sketches,
    zones,
)
from storkline.register import BIRTHS
from storkline.sources.sheets import read_csv_texts, read_workbooks
from storkline.sources.tables import read_table
from storkline.storage.scratch import scratch_folder


def zone_commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed folder as committed, uncommitted, marker only or empty."""
    return zones.folder_states(read_table(spark, data_dir, "zone_entries"))


def silver_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find committed raw folders whose silver output is missing, incomplete or stale."""
    return zones.folders_to_rerun(read_table(spark, data_dir, "zone_entries"))


def changed_since_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files that differ from their landed copy."""
    return zones.find_changed_sources(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "zone_entries"),
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks that were delivered under more than one path."""
    return zones.find_duplicate_files(read_table(spark, data_dir, "workbooks"))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ingest date ranges in which a hospital delivered no extracts."""
    extracts = read_table(spark, data_dir, "extracts")
    hospitals = read_table(spark, data_dir, "hospitals")
    return deliveries.find_delivery_gaps(extracts, hospitals)


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile declared and loaded row counts for each extract."""
    extracts = read_table(spark, data_dir, "extracts")
    rows = read_table(spark, data_dir, "birth_rows")
    return deliveries.reconcile_counts(extracts, rows)


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each hospital's delay between a birth and its first report."""
    return deliveries.first_report_delays(read_table(spark, data_dir, "birth_rows"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample, stratified by hospital, to check against the paper register."""
    return deliveries.stratified_sample(read_table(spark, data_dir, "birth_rows"))


def header_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each delivered header to a column name, flagging placeholders and collisions."""
    return headers.header_names(read_table(spark, data_dir, "extracts"))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required and optional columns missing from each extract."""
    return headers.missing_columns(read_table(spark, data_dir, "extracts"))


def header_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the misspelt header that best matches each missing required column."""
    return headers.suggest_repairs(read_table(spark, data_dir, "extracts"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added or removed between a hospital's consecutive extracts."""
    return headers.detect_schema_changes(read_table(spark, data_dir, "extracts"))


def label_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each row's categorical, place and notes columns to canonical labels."""
    columns = [
        "sexo",
        "municipio_residencia",
        *BIRTHS.optional,
        "tipo_parto",
        "observaciones",
    ]
    return cells.normalise_labels(
        read_table(spark, data_dir, "birth_rows"), columns
    ).select("row_id", *columns)


def text_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells affected by null tokens, trimming and blank removal, per hospital and column."""
    return cells.count_cleaning_effects(read_table(spark, data_dir, "birth_rows"))


def source_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null tokens in each column, and how often padding prevents one from being parsed as null."""
    return cells.count_null_tokens(read_table(spark, data_dir, "birth_rows"))


def drop_placeholder_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values lost by dropping placeholder columns, per workbook and column."""
    workbooks = read_table(spark, data_dir, "workbooks").select(
        "source_path", "content"
    )
    return cells.find_populated_placeholders(read_workbooks(workbooks))


def integer_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strings that a lenient integer cast turns into null or truncates."""
    return cells.find_lossy_integer_casts(read_table(spark, data_dir, "birth_rows"))


def strict_integer_hardening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast gestational weeks and prenatal visits to integers in the extracts where the cast is lossless."""
    columns = ["semanas_gestacion", "consultas_prenatales"]
    cast_rows = cells.cast_integers_losslessly(
        read_table(spark, data_dir, "birth_rows"), columns
    )
    return cast_rows.select(
        "row_id", "extract_id", "accepted", "offending_cells", *columns
    )


def birth_date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's birth date and validate it against the year, period and ingest date."""
    return cells.check_birth_dates(read_table(spark, data_dir, "birth_rows"))


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each readable CSV export from all of its cells."""
    exports = read_table(spark, data_dir, "csv_exports").select("file_id", "content")
    return cells.infer_types(read_csv_texts(exports))


def municipality_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each row's free-text place name to a municipality, allowing small misspellings."""
    return match_places(
        read_table(spark, data_dir, "birth_rows"),
        read_table(spark, data_dir, "municipalities"),
    )


def contract_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all birth rows as one delivery and return the violations and the first failed check."""
    return check_contract(read_table(spark, data_dir, "birth_rows"))


def contract_verdict_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract violations and verdict for each ingest date, without publishing."""
    return check_contract(read_table(spark, data_dir, "birth_rows"), by=["ingest_date"])


def rule_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule in the rule table for each ingest date."""
    rows = read_table(spark, data_dir, "birth_rows")
    rule_table = read_table(spark, data_dir, "quality_rules")
    return rules.check_rule_table(rows, rule_table)


def range_bounds_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest bounds for the numeric columns that have no range rule."""
    return rules.suggest_ranges(read_table(spark, data_dir, "birth_rows"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cleaned column: nulls, distinct values, min, max and most frequent value."""
    return profile.profile_columns(read_table(spark, data_dir, "birth_rows"))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each categorical column between consecutive ingest dates."""
    return profile.measure_label_drift(read_table(spark, data_dir, "birth_rows"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct certificates and mothers from stored sketches, per ingest date and cumulatively."""
    sketch_table = sketches.store_id_sketches(
        read_table(spark, data_dir, "birth_rows"), scratch_folder(spark)
    )
    return sketches.distinct_counts(sketch_table.read())


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of ages and measures, per hospital and overall."""
    return sketches.numeric_quantiles(read_table(spark, data_dir, "birth_rows"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent raw values of each text column, to discover placeholder values and new null tokens."""
    return sketches.frequent_values(read_table(spark, data_dir, "birth_rows"))
