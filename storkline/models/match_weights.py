"""Probabilistic record linkage for rows with a missing certificate or mother id.

Uses the Fellegi-Sunter model (1969). Each field adds log(m / u) to the log odds of a match, where m is the
probability of its comparison outcome (same value, both null, different) for two rows of the same birth and u is
the probability for two random rows. m is estimated from resubmitted certificates and u from value frequencies.

Two rows match if the odds reach the threshold, regardless of how many fields differ. To avoid pairwise comparison,
candidates are joined on a match key built from the fields they agree on. A row can have hundreds of match keys,
so a coarser blocking pass limits key generation to the blocks it shares with another row.

Rows with different certificates may also be twins, who share all maternal fields. Only the baby's own fields
distinguish the two cases, with the register's ratio of reissued certificates to twins as the prior odds.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storkline.functions.dates import birth_date
from storkline.functions.names import normalize_label
from storkline.models.linkage import link_records
from storkline.operators.components import connected_components
from storkline.operators.conform import conform
from storkline.operators.skew import join_summary
from storkline.register import CERTIFICATE
from storkline.storage.scratch import stage

# Twins agree on all other fields, so rows that differ in two of these are treated as different babies.
BABY_FIELDS = ("sexo", "peso_gramos", "talla_cm")
FIELDS = (
    *BABY_FIELDS,
    "hospital_id",
    "birth_date",
    "place",
    "edad_madre",
    "edad_padre",
    "pregnancy",
    "schooling",
)
_OUTCOMES = ("same", "both_blank", "different")
# Birth weights within this tolerance get a fourth outcome, "near", to allow for reweighing.
_WEIGHT, _NEAR_GRAMS = "peso_gramos", 50
# Sentinel for blocking on mother id. All other blocks are bit masks over FIELDS.
_MOTHER_BLOCK = -1


@dataclass(frozen=True)
class MatchWeights:
    """Prior log odds of a match and the weight added by each field's comparison outcome.

    `near_weight` applies to birth weights that differ within the tolerance. `two_certificates` is the log odds
    that two certificates with the same mother and birth date refer to one baby rather than twins.
    """

    prior: float
    same: dict[str, float]
    both_blank: dict[str, float]
    different: dict[str, float]
    near_weight: float
    two_certificates: float

    def agreement(self, field: str, value: Column) -> Column:
        return F.when(value.isNull(), self.both_blank[field]).otherwise(
            self.same[field]
        )

    def mildest_difference(self, field: str) -> float:
        return (
            max(self.different[field], self.near_weight)
            if field == _WEIGHT
            else self.different[field]
        )

    def probability(self, left: Column, right: Column) -> Column:
        """Return the probability that two records (structs of the certificate and FIELDS) are the same birth."""

        def score_field(field: str) -> Column:
            weight = F.when(
                left[field].eqNullSafe(right[field]), self.agreement(field, left[field])
            )
            if field == _WEIGHT:
                weight = weight.when(_is_near_weight(left, right), self.near_weight)
            return weight.otherwise(self.different[field])

        unrelated_odds = F.exp(-self.prior - sum(map(score_field, FIELDS)))
        twin_odds = F.exp(-self.two_certificates - sum(map(score_field, BABY_FIELDS)))
        return 1 / (
            1
            + unrelated_odds
            + F.when(left[CERTIFICATE] != right[CERTIFICATE], twin_odds).otherwise(0)
        )


def _is_near_weight(left: Column, right: Column) -> Column:
    return (left[_WEIGHT] != right[_WEIGHT]) & (
        F.abs(left[_WEIGHT] - right[_WEIGHT]) <= _NEAR_GRAMS
    )


def prepare_comparison_records(raw: DataFrame) -> DataFrame:
    """Return each row's ids and normalised FIELDS. Correlated columns are combined into one comparison field."""

    def concat_columns(*columns: Column) -> Column:
        return F.nullif(F.array_join(F.array(*columns), "|", ""), F.lit("|"))

    fields = {
        "sexo": normalize_label(F.col("sexo")),
        "birth_date": birth_date(F.col("fecha_nacimiento")),
        "place": normalize_label(F.col("municipio_residencia")),
        "pregnancy": concat_columns(
            *[
                F.col(name).cast("string")
                for name in ("semanas_gestacion", "consultas_prenatales")
            ]
        ),
        "schooling": concat_columns(
            normalize_label(F.col("nivel_educativo_madre")),
            normalize_label(F.col("nivel_educativo_padre")),
        ),
    }
    return (
        conform(raw)
        .withColumns(fields)
        .select("row_id", CERTIFICATE, "id_madre", *FIELDS)
    )


@dataclass(frozen=True)
class _AgreementCounts:
    """Total number of record `pairs` and their agreement counts, keyed by (field, 'same', 'near' or 'both_blank')."""

    pairs: float
    counts: dict[tuple[str, str], float]

    def count(self, field: str, outcome: str) -> float:
        if outcome == "different":
            return max(
                self.pairs
                - sum(
                    self.count(field, other) for other in ("same", "near", "both_blank")
                ),
                0,
            )
        return self.counts.get((field, outcome), 0)


def _count_known_match_agreements(records: DataFrame) -> _AgreementCounts:
    """Count field agreements between the first and last row of each resubmitted certificate."""
    version = F.struct("row_id", *FIELDS)
    first = F.col("first")
    last = F.col("last")
    conditions = {(name, "same"): first[name] == last[name] for name in FIELDS}
    conditions |= {
        (name, "both_blank"): first[name].isNull() & last[name].isNull()
        for name in FIELDS
    }
    conditions[_WEIGHT, "near"] = _is_near_weight(first, last)
    num_pairs, *counts = (
        records.dropna(subset=CERTIFICATE)
        .groupBy(CERTIFICATE)
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .filter(first.row_id != last.row_id)
        .agg(F.count("*"), *map(F.count_if, conditions.values()))
        .first()
    )
    return _AgreementCounts(num_pairs, dict(zip(conditions, counts)))


def _count_all_pair_agreements(records: DataFrame) -> _AgreementCounts:
    """Count field agreements over all pairs from value frequencies: n rows with one value form n(n-1)/2 pairs."""
    # Approximate the pairs within the weight tolerance by those sharing a bucket twice as wide.
    bucketed = records.withColumn("band", F.rint(F.col(_WEIGHT) / (2 * _NEAR_GRAMS)))
    names = [*FIELDS, "band"]
    hashed = bucketed.select(
        *[
            F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name)
            for name in names
        ]
    )
    by_outcome = (
        hashed.unpivot([], names, "field", "value")
        .groupBy("field", "value")
        .count()
        .groupBy(
            "field", F.when(F.col("value").isNull(), "both_blank").otherwise("same")
        )
        .agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2))
    )
    counts = {
        (field, outcome): num_pairs
        for field, outcome, num_pairs in by_outcome.collect()
    }
    counts[_WEIGHT, "near"] = counts.get(("band", "same"), 0) - counts.get(
        (_WEIGHT, "same"), 0
    )
    return _AgreementCounts(math.comb(records.count(), 2), counts)


def _reissue_odds(records: DataFrame) -> float:
    """Estimate the odds that multiple certificates for a mother and birth date are reissues (same weight), not twins."""
    has_multiple_certificates = F.min(CERTIFICATE) != F.max(CERTIFICATE)
    has_same_weight = F.min(_WEIGHT) == F.max(_WEIGHT)
    reissues, twins = (
        records.dropna(subset=["id_madre", "birth_date"])
        .groupBy("id_madre", "birth_date")
        .agg(F.when(has_multiple_certificates, has_same_weight).alias("reissued"))
        .agg(F.count_if("reissued"), F.count_if(~F.col("reissued")))
        .first()
    )
    return (reissues + 1) / (twins + 1)


def estimate_weights(records: DataFrame) -> MatchWeights:
    """Estimate match weights from three aggregations: known matches, value frequencies and known twins."""
    matches = _count_known_match_agreements(records)
    all_pairs = _count_all_pair_agreements(records)

    def compute_weight(field: str, outcome: str) -> float:
        u = (all_pairs.count(field, outcome) + 1) / (all_pairs.pairs + 3)
        # Smooth m towards u with one pseudo-pair, so every weight is 0 when there are no known matches.
        m = (matches.count(field, outcome) + u) / (matches.pairs + 1)
        return math.log(m / u)

    weights = {
        outcome: {field: compute_weight(field, outcome) for field in FIELDS}
        for outcome in _OUTCOMES
    }
    return MatchWeights(
        prior=math.log((matches.pairs + 1) / (all_pairs.pairs + 1)),
        near_weight=compute_weight(_WEIGHT, "near"),
        two_certificates=math.log(_reissue_odds(records)),
        **weights,
    )


def _disagreement_masks(weights: MatchWeights, min_log_odds: float) -> list[int]:
    """Return the field sets, as bit masks over FIELDS, in which a pair can differ and still reach `min_log_odds`."""

    def can_match(mask: int) -> bool:
        masked_fields = {name for bit, name in enumerate(FIELDS) if mask >> bit & 1}
        max_weights = (
            max(weights.same[name], weights.both_blank[name])
            for name in FIELDS
            if name not in masked_fields
        )
        log_odds = (
            weights.prior
            + sum(max_weights)
            + sum(map(weights.mildest_difference, masked_fields))
        )
        return (
            log_odds >= min_log_odds
            and len(masked_fields.intersection(BABY_FIELDS)) < 2
        )

    return [0, *filter(can_match, range(1, 1 << len(FIELDS)))]


def _unmasked_fields(mask: int) -> list[str]:
    return [name for bit, name in enumerate(FIELDS) if not mask >> bit & 1]


def _build_blocking_masks(
    weights: MatchWeights, patterns: list[int]
) -> dict[int, list[int]]:
    """Greedily cover the disagreement `patterns` with a few blocking masks, assigning each pattern to exactly one.

    Rows that differ by one of a block's patterns agree on all fields outside its mask. A mask is widened only
    while those fields still give at least even odds of a match, so few rows share a blocking key by chance.
    """
    log_odds = [
        weights.prior + sum(map(weights.same.get, _unmasked_fields(mask)))
        for mask in range(1 << len(FIELDS))
    ]
    candidate_masks = sorted(
        {*patterns, *(mask for mask, score in enumerate(log_odds) if score >= 0)}
    )
    blocks = {}
    while patterns:
        block = max(
            candidate_masks,
            key=lambda mask: (
                sum(pattern | mask == mask for pattern in patterns),
                log_odds[mask],
            ),
        )
        blocks[block] = [pattern for pattern in patterns if pattern | block == block]
        patterns = [pattern for pattern in patterns if pattern | block != block]
    return blocks


def _shuffle_join(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Inner-join like `join_summary`, but never broadcast, because Spark underestimates the size of exploded data."""
    return df.join(stage(summary).hint("shuffle_hash"), key)


def _is_partner_in(block: Column) -> Column:
    """Check whether a row can be a link target in `block`.

    Only rows with a missing id qualify: in the mother block if the mother id is known, otherwise in all other blocks.
    """
    is_mother_block = block == _MOTHER_BLOCK
    return F.when(F.col("id_madre").isNull(), ~is_mother_block).otherwise(
        is_mother_block & F.col(CERTIFICATE).isNull()
    )


def _find_candidates(records: DataFrame, blocks: Iterable[int]) -> DataFrame:
    """Return records that share a blocking key, at least one of them an eligible partner, with their shared `blocks`."""

    def make_entry(block: int, key: Column) -> Column:
        return F.struct(F.lit(block).alias("block"), key.alias("key"))

    field_hashes = [F.xxhash64(F.lit(name), name).alias(name) for name in FIELDS]
    entries = [
        make_entry(block, F.xxhash64(F.lit(block), *_unmasked_fields(block)))
        for block in blocks
    ]
    mother_entry = make_entry(
        _MOTHER_BLOCK,
        F.when(
            F.col("id_madre").isNotNull(), F.xxhash64(F.lit(_MOTHER_BLOCK), "id_madre")
        ),
    )
    blocking_keys = (
        records.select("row_id", CERTIFICATE, "id_madre", *field_hashes)
        .select(
            "row_id", CERTIFICATE, "id_madre", F.inline(F.array(mother_entry, *entries))
        )
        .filter(F.col("key").isNotNull())
    )
    missing_id_keys = blocking_keys.filter(
        F.col(CERTIFICATE).isNull() | F.col("id_madre").isNull()
    )
    first_partners = (
        missing_id_keys.filter(_is_partner_in(F.col("block")))
        .groupBy("key", "block")
        .agg(F.min("row_id").alias("first"))
    )
    shared_blocks = (
        _shuffle_join(blocking_keys.select("row_id", "key"), first_partners, "key")
        .filter("row_id != first")
        .select(F.explode(F.array("row_id", "first")).alias("row_id"), "block")
        .groupBy("row_id")
        .agg(F.collect_set("block").alias("blocks"))
    )
    return _shuffle_join(records, shared_blocks, "row_id")


def _match_keys(
    candidates: DataFrame,
    blocks: dict[int, list[int]],
    weights: MatchWeights,
    min_log_odds: float,
) -> DataFrame:
    """Build a match key for each disagreement pattern in a row's blocks that can still reach `min_log_odds`.

    The key is the XOR of the unmasked fields' hashes. In the mother block it also includes the mother id.
    """
    field_hashes, log_odds = [], F.lit(weights.prior)
    for bit, name in enumerate(FIELDS):
        is_masked = F.getbit("aside", F.lit(bit)) == 1
        field_hashes.append(F.when(is_masked, 0).otherwise(F.col(f"digest_{name}")))
        log_odds += F.when(is_masked, weights.mildest_difference(name)).otherwise(
            F.col(f"agreement_{name}")
        )
    block = F.col("block")
    key = reduce(lambda left, right: left.bitwiseXOR(right), field_hashes)
    patterns_by_block = F.map_from_arrays(
        F.lit(list(blocks)), F.lit(list(blocks.values()))
    )
    return (
        candidates.select(
            "row_id",
            CERTIFICATE,
            "id_madre",
            "blocks",
            *[F.xxhash64(F.lit(name), name).alias(f"digest_{name}") for name in FIELDS],
            *[
                weights.agreement(name, F.col(name)).alias(f"agreement_{name}")
                for name in FIELDS
            ],
        )
        .withColumn("block", F.explode("blocks"))
        .withColumn("aside", F.explode(patterns_by_block[block]))
        .filter(log_odds >= min_log_odds)
        .withColumn(
            "key",
            F.when(block == _MOTHER_BLOCK, F.xxhash64(key, "id_madre")).otherwise(key),
        )
        .select("row_id", "key", _is_partner_in(block).alias("is_partner"))
    )


def probable_links(
    records: DataFrame, weights: MatchWeights, min_probability: float
) -> DataFrame:
    """Return (`row_id`, `partner`, `probability`) links connecting each row with a missing id to all its matches.

    Rows that share a match key are similar enough that each is compared only with the key's first eligible partner.
    A row with a mother id links only to partners whose mother id is the same or null.
    """
    min_log_odds = math.log(min_probability / (1 - min_probability))
    patterns = _disagreement_masks(weights, min_log_odds)
    blocks = _build_blocking_masks(weights, patterns)
    candidates = stage(_find_candidates(records, blocks))
    keys = _match_keys(
        candidates, blocks | {_MOTHER_BLOCK: patterns}, weights, min_log_odds
    )
    partners = (
        keys.filter("is_partner").groupBy("key").agg(F.min("row_id").alias("partner"))
    )
    # Force a sort-merge join: Spark decides on a broadcast by file size, but these structs are far larger in memory.
    comparison_fields = candidates.select(
        "row_id", F.struct(CERTIFICATE, *FIELDS)
    ).hint("merge")
    return (
        _shuffle_join(keys, partners, "key")
        .filter("row_id != partner")
        .select("row_id", "partner")
        .distinct()
        .join(comparison_fields.toDF("row_id", "one"), "row_id")
        .join(comparison_fields.toDF("partner", "other"), "partner")
        .select(
            "row_id",
            "partner",
            weights.probability(F.col("one"), F.col("other")).alias("probability"),
        )
        .filter(F.col("probability") >= min_probability)
    )


def link_probable_births(raw: DataFrame, min_probability: float = 0.99) -> DataFrame:
    """Assign each row a `birth_id` using both exact and probabilistic linkage.

    `exact_birth_id` is the result of exact linkage alone. `match_probability` is the highest probability among
    the row's probabilistic links, or null if it has none.
    """
    records = stage(prepare_comparison_records(raw))
    links = stage(probable_links(records, estimate_weights(records), min_probability))
    exact_ids = stage(
        link_records(records).select(
            "row_id", F.col("birth_id").alias("exact_birth_id")
        )
    )

    edges = links.join(exact_ids, "row_id").join(
        exact_ids.toDF("partner", "other"), "partner"
    )
    components = stage(connected_components(edges.select("exact_birth_id", "other")))
    min_ids = components.groupBy("component").agg(F.min("node").alias("merged_id"))
    id_mapping = join_summary(components, min_ids, "component").select(
        F.col("node").alias("exact_birth_id"), "merged_id"
    )
    max_probabilities = (
        links.select(
            F.explode(F.array("row_id", "partner")).alias("row_id"), "probability"
        )
        .groupBy("row_id")
        .agg(F.max("probability").alias("match_probability"))
    )
    return (
        exact_ids.join(id_mapping, "exact_birth_id", "left")
        .join(max_probabilities, "row_id", "left")
        .withColumn("birth_id", F.coalesce("merged_id", "exact_birth_id"))
        .select("row_id", "birth_id", "exact_birth_id", "match_probability")
    )
