"""Flag extracts that satisfy the data contract but are anomalous for their hospital.

Each extract is profiled by its row count, its null rate per column and the proportion of rows in key value ranges.
Each proportion gets a z-score against the hospital's other extracts. The score accounts for sample size, so small
extracts are not flagged for sampling noise, and for the hospital's overdispersion, so large ones are not flagged
for minor differences. Scores are centred on the hospital's median, which is robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storkline.contract import violates_any_rule
from storkline.functions.dates import birth_date
from storkline.functions.names import missing_names, normalize_label
from storkline.operators.conform import conform
from storkline.operators.skew import join_summary
from storkline.quality.headers import with_column_names
from storkline.register import (
    BIRTHS,
    LOW_WEIGHT_THRESHOLD_GRAMS,
    MEASURES,
    PLAUSIBLE_RANGES,
    PRETERM_THRESHOLD_WEEKS,
    TEEN_AGE_THRESHOLD,
    plausible_or_null,
)
from storkline.storage.scratch import stage

VOLUME_SIGNAL = "row_count"
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
# Lower bound on the spread of log row counts, even for hospitals with very stable volumes.
_MIN_VOLUME_SPREAD = 0.5
_MONITORED_COLUMNS = (*BIRTHS.columns, *MEASURES)
_BASELINE_KEY = ["hospital_id", "signal"]


def _signal_conditions() -> dict[str, Column]:
    """Return each signal's predicate on a cleaned row. A predicate is null when it cannot be evaluated."""
    date_of_birth = F.col("birth_date")
    return {
        **{f"null_{name}": F.col(name).isNull() for name in _MONITORED_COLUMNS},
        **{
            f"implausible_{name}": ~F.col(name).between(*bounds)
            for name, bounds in PLAUSIBLE_RANGES.items()
        },
        "unparsable_birth_date": F.when(
            F.col("fecha_nacimiento").isNotNull(), date_of_birth.isNull()
        ),
        "period_differs_from_birth_month": F.col("periodo_de_reporte")
        != F.month(date_of_birth),
        "teenage_mother": F.col("edad_madre") < TEEN_AGE_THRESHOLD,
        "mother_35_or_older": F.col("edad_madre") >= 35,
        "father_younger_than_mother": plausible_or_null("edad_padre")
        < F.col("edad_madre"),
        "low_weight": plausible_or_null("peso_gramos") < LOW_WEIGHT_THRESHOLD_GRAMS,
        "preterm": plausible_or_null("semanas_gestacion") < PRETERM_THRESHOLD_WEEKS,
        "boy": normalize_label(F.col("sexo")) == "masculino",
        "caesarean": normalize_label(F.col("tipo_parto")) == "cesarea",
    }


def _summarize_extracts(extracts: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one row per extract, with its missing columns (`absent`) and each signal's `hits` and `trials`."""
    signals = _signal_conditions()
    counts = (
        conform(raw)
        .withColumn("birth_date", birth_date(F.col("fecha_nacimiento")))
        .withColumns(signals)
        .groupBy("extract_id")
        .agg(
            F.count("*").alias(VOLUME_SIGNAL),
            F.bool_or(violates_any_rule(BIRTHS.ranges)).alias("out_of_range"),
            F.array(*map(F.count_if, signals)).alias("hits"),
            F.array(*map(F.count, signals)).alias("trials"),
        )
    )
    missing_columns = missing_names(_MONITORED_COLUMNS, F.col("names")).alias("absent")
    return (
        with_column_names(extracts)
        .select("extract_id", "hospital_id", "ingest_date", missing_columns)
        .join(counts, "extract_id", "left")
        .fillna({VOLUME_SIGNAL: 0, "out_of_range": False})
    )


def _log_likelihood(hits: Column, trials: Column) -> Column:
    """Return the binomial log-likelihood at the maximum likelihood estimate, `hits / trials`."""
    return sum(
        F.coalesce(count * F.log(F.try_divide(count, trials)), F.lit(0.0))
        for count in (hits, trials - hits)
    )


def _estimate_overdispersion(proportions: DataFrame) -> DataFrame:
    """Estimate each hospital's intraclass `correlation` between rows of an extract, which causes overdispersion.

    It is estimated per signal from Pearson's chi-squared statistic. The median across signals is used because
    a data quality issue affects only a few of them.
    """
    hits = F.sum("hits")
    trials = F.sum("trials")
    num_extracts = F.count("*")
    sum_of_squares = (
        F.sum(F.col("hits") / F.col("trials") * F.col("hits")) - hits / trials * hits
    )
    chi_squared = F.try_divide(sum_of_squares, hits / trials * (1 - hits / trials))
    correlation = F.try_divide(
        chi_squared - (num_extracts - 1), trials - num_extracts
    ).alias("correlation")
    median_correlation = F.least(
        F.greatest(F.median("correlation"), F.lit(0.0)), F.lit(1.0)
    ).alias("correlation")
    return (
        proportions.groupBy(*_BASELINE_KEY)
        .agg(correlation)
        .groupBy("hospital_id")
        .agg(median_correlation)
    )


def _proportion_scores(summaries: DataFrame) -> DataFrame:
    """Score each proportion against the hospital's other extracts, as the signed square root of the G statistic."""
    observed = F.col("hits") / F.col("trials")
    trials = F.col("trials") / (1 + (F.col("trials") - 1) * F.col("correlation"))
    hits = observed * trials
    by_signal = F.arrays_zip(
        F.lit(list(_signal_conditions())).alias("signal"), "hits", "trials"
    )
    # A column missing from the extract is entirely null, but that is schema drift rather than a value anomaly.
    is_missing_column = F.array_contains(
        "absent", F.regexp_extract("signal", "^null_(.*)", 1)
    )
    proportions = summaries.select(
        "extract_id", "hospital_id", "absent", F.inline(by_signal)
    )
    proportions = proportions.filter((F.col("trials") > 0) & ~is_missing_column)
    proportions = join_summary(
        proportions, _estimate_overdispersion(proportions), "hospital_id"
    )
    totals = proportions.groupBy(*_BASELINE_KEY).agg(
        F.sum(hits).alias("all_hits"), F.sum(trials).alias("all_trials")
    )

    all_hits = F.col("all_hits")
    all_trials = F.col("all_trials")
    unpooled_log_likelihood = _log_likelihood(hits, trials) + _log_likelihood(
        all_hits - hits, all_trials - trials
    )
    g_statistic = F.greatest(
        2 * (unpooled_log_likelihood - _log_likelihood(all_hits, all_trials)),
        F.lit(0.0),
    )
    z = F.signum(observed - all_hits / all_trials) * F.sqrt(g_statistic)
    return join_summary(proportions, totals, _BASELINE_KEY).select(
        "extract_id", *_BASELINE_KEY, observed.alias("observed"), z.alias("z")
    )


def score_extracts(
    extracts: DataFrame, raw: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return each extract's anomaly `score`, its top-scoring `signal`, and that signal's observed and median values.

    `flagged` marks the extracts that satisfy the data contract and score above `threshold`.
    """
    summaries = stage(_summarize_extracts(extracts, raw))
    volumes = summaries.select(
        "extract_id",
        "hospital_id",
        F.lit(VOLUME_SIGNAL),
        VOLUME_SIGNAL,
        F.log1p(VOLUME_SIGNAL) / _MIN_VOLUME_SPREAD,
    )
    signal_scores = _proportion_scores(summaries).union(volumes)

    quartiles = F.percentile_approx("z", [0.25, 0.5, 0.75])
    volume_spread = F.when(
        F.col("signal") == VOLUME_SIGNAL, (quartiles[2] - quartiles[0]) / _NORMAL_IQR
    )
    baselines = signal_scores.groupBy(*_BASELINE_KEY).agg(
        quartiles[1].alias("centre"),
        F.greatest(volume_spread, F.lit(1.0)).alias("spread"),
        F.percentile_approx("observed", 0.5).alias("usual"),
    )
    score = (F.abs(F.col("z") - F.col("centre")) / F.col("spread")).alias("score")
    top_signals = (
        join_summary(signal_scores, baselines, _BASELINE_KEY)
        .groupBy("extract_id")
        .agg(F.max(F.struct(score, "signal", "observed", "usual")).alias("oddest"))
    )
    satisfies_contract = ~F.arrays_overlap(
        "absent", F.lit(list(BIRTHS.required))
    ) & ~F.col("out_of_range")
    return summaries.join(top_signals, "extract_id").select(
        "extract_id",
        "hospital_id",
        "ingest_date",
        VOLUME_SIGNAL,
        satisfies_contract.alias("keeps_contract"),
        "oddest.*",
        (satisfies_contract & (F.col("oddest.score") > threshold)).alias("flagged"),
    )
