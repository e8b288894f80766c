"""Tests for birth record linkage and extract anomaly detection. All injected faults are synthetic."""

from collections import Counter, defaultdict
from random import Random

import pytest

from storkline.models.anomalies import score_extracts
from storkline.models.linkage import link_births
from storkline.models.match_weights import (
    BABY_FIELDS,
    FIELDS,
    MatchWeights,
    link_probable_births,
    probable_links,
)
from storkline.sources.tables import read_table
from storkline.storage.scratch import stage
from tests import by_hand
from tests.support import (
    HEADERS,
    assert_rows_equal,
    birth,
    make_dataframe,
    parametrize_queries,
    read_table_rows,
)


def _expected_birth_clusters(data_dir) -> list[set]:
    rows = by_hand.cleaned_rows(data_dir)
    first_id_by_key = {}
    edges = []
    for row in rows:
        baby_key = (
            by_hand.birth_date(row["fecha_nacimiento"]),
            by_hand.label(row["sexo"]),
            row["peso_gramos"],
        )
        for key in ((row["numero_certificado"],), (row["id_madre"], *baby_key)):
            if None not in key:
                edges.append(
                    (row["row_id"], first_id_by_key.setdefault(key, row["row_id"]))
                )
    return by_hand.find_components([row["row_id"] for row in rows], edges)


@parametrize_queries("birth_record_linkage")
def test_birth_clusters_match_reference(result, data_dir):
    certificate_by_row = {
        row["row_id"]: row["numero_certificado"]
        for row in by_hand.cleaned_rows(data_dir)
    }
    expected = []
    for cluster in _expected_birth_clusters(data_dir):
        stats = (
            min(cluster),
            len(cluster),
            len({certificate_by_row[row_id] for row_id in cluster} - {None}),
        )
        expected += [(row_id, *stats) for row_id in cluster]
    assert_rows_equal(result.rows, expected)


def test_long_chain_of_reissued_certificates_links_to_one_birth(spark):
    shared_fields = {"id_madre": 1, "fecha_nacimiento": "2023-12-01", "sexo": "F"}
    rows = [
        birth(
            n,
            numero_certificado=n // 2,
            peso_gramos=3000.0 + (n + 1) // 2,
            **shared_fields,
        )
        for n in range(200)
    ]
    assert_rows_equal(
        link_births(make_dataframe(spark, "birth_rows", rows)),
        [(n, 0, 200, 100) for n in range(200)],
    )


@parametrize_queries("probabilistic_record_linkage")
def test_probabilistic_linkage_only_merges_exact_match_clusters(result, data_dir):
    expected = [
        (row_id, min(cluster))
        for cluster in _expected_birth_clusters(data_dir)
        for row_id in cluster
    ]
    assert_rows_equal(
        [(row.row_id, row.exact_birth_id) for row in result.rows], expected
    )
    clusters = defaultdict(set)
    for row in result.rows:
        clusters[row.birth_id].add(row.row_id)
        assert row.match_probability is None or 0.99 <= row.match_probability <= 1
    assert all(row.exact_birth_id in clusters[row.birth_id] for row in result.rows)
    assert all(birth_id == min(row_ids) for birth_id, row_ids in clusters.items())


def test_links_duplicates_with_missing_ids_and_one_corrupted_field(spark, sample_dir):
    rng, rows = Random(1), read_table_rows(sample_dir, "birth_rows")
    originals = dict(enumerate(rng.sample(rows, 400)))
    for row_id, original in originals.items():
        corrupted_field = rng.choice(
            [
                "edad_padre",
                "municipio_residencia",
                "peso_gramos",
                "fecha_nacimiento",
                "sexo",
            ]
        )
        id_overrides = {"row_id": row_id, "numero_certificado": None, "id_madre": None}
        rows.append(
            original
            | id_overrides
            | {corrupted_field: rng.choice(rows)[corrupted_field]}
        )
    near_duplicate = originals[0] | {"peso_gramos": 4321.0, "talla_cm": 43.21}
    rows += [
        near_duplicate
        | {"row_id": -mother_id, "numero_certificado": None, "id_madre": mother_id}
        for mother_id in (1, 2)
    ]
    birth_ids = {
        row.row_id: row.birth_id
        for row in link_probable_births(
            make_dataframe(spark, "birth_rows", rows)
        ).collect()
    }

    linked_count = sum(
        birth_ids[row_id] == birth_ids[original["row_id"]]
        for row_id, original in originals.items()
    )
    assert linked_count >= 0.9 * len(originals)
    assert birth_ids[-1] != birth_ids[-2]
    birth_mother_pairs = {
        (birth_ids[row["row_id"]], row["id_madre"])
        for row in rows
        if row["id_madre"] is not None
    }
    assert (
        sum(
            count > 1
            for count in Counter(
                birth_id for birth_id, _ in birth_mother_pairs
            ).values()
        )
        <= 0.01 * linked_count
    )


def test_links_reissues_and_rows_with_three_null_fields_but_not_twins(
    spark, sample_dir
):
    rows = read_table_rows(sample_dir, "birth_rows")
    eligible_rows = [
        row
        for row in rows
        if row["numero_certificado"] and 2000 < (row["peso_gramos"] or 0) < 4500
    ]
    originals = Random(2).sample(eligible_rows, 700)
    null_fields = dict.fromkeys(("edad_padre", "edad_madre", "semanas_gestacion"))
    for row_id, row in enumerate(originals):
        reissue = {"numero_certificado": -1 - row_id}
        cases = [
            reissue | {"peso_gramos": row["peso_gramos"] + 400},
            reissue,
            null_fields | {"numero_certificado": None},
        ]
        # Rows after the first 300 keep their certificate numbers, so the model learns that true matches can lack these fields.
        rows.append(
            row
            | {"row_id": row_id, "id_madre": None}
            | (cases[row_id // 100] if row_id < 300 else null_fields)
        )
    birth_ids = {
        row.row_id: row.birth_id
        for row in link_probable_births(
            make_dataframe(spark, "birth_rows", rows)
        ).collect()
    }

    linked_counts = Counter(
        n // 100
        for n, row in enumerate(originals)
        if birth_ids[n] == birth_ids[row["row_id"]]
    )
    assert linked_counts[0] <= 5 and linked_counts[1] >= 95 and linked_counts[2] >= 90


def test_links_all_allowed_mismatch_patterns_without_broadcast(spark):
    agree_weights, null_weights, disagree_weights = (
        dict.fromkeys(FIELDS, weight) for weight in (3.0, 0.0, -1.0)
    )
    weights = MatchWeights(
        -12.0,
        agree_weights,
        null_weights,
        disagree_weights,
        near_weight=-1.0,
        two_certificates=20.0,
    )
    rows, expected = [], []
    for mask in range(1 << len(FIELDS)):
        mismatches = {name for bit, name in enumerate(FIELDS) if mask >> bit & 1}
        for case_index, mother_offsets in enumerate(
            [(0, 0), (0, None), (None, None), (0, 1)]
        ):
            base_id = 2 * (4 * mask + case_index)
            mother_id, other_mother_id = (
                None if offset is None else base_id + offset
                for offset in mother_offsets
            )
            rows.append(
                (base_id + 1, base_id, mother_id, *[100 * base_id for _ in FIELDS])
            )
            rows.append(
                (
                    base_id,
                    None,
                    other_mother_id,
                    *[100 * (base_id + (name in mismatches)) for name in FIELDS],
                )
            )
            if (
                len(mismatches) <= 3
                and len(mismatches.intersection(BABY_FIELDS)) < 2
                and mother_offsets != (0, 1)
            ):
                expected.append((base_id + 1, base_id))
    schema = ", ".join(
        f"{name} bigint"
        for name in ("row_id", "numero_certificado", "id_madre", *FIELDS)
    )
    links = probable_links(stage(spark.createDataFrame(rows, schema)), weights, 0.99)

    assert_rows_equal(links.select("row_id", "partner"), expected)
    assert (
        "BroadcastExchange" not in links._jdf.queryExecution().executedPlan().toString()
    )


def test_small_shift_in_large_extract_is_flagged_only_for_low_variance_hospital(spark):
    def make_fields(extract_id, row_index):
        baseline = 0.3 if extract_id < 10 else 0.1 + 0.04 * (extract_id - 10)
        null_rates = {
            "edad_madre": 0.38 if extract_id == 0 else baseline,
            "edad_padre": baseline,
            "periodo_de_reporte": baseline,
        }
        fields = {
            name: None if row_index < 2000 * rate else "12"
            for name, rate in null_rates.items()
        }
        return fields | {"extract_id": extract_id, "hospital_id": extract_id // 10}

    rows = [
        birth(2000 * extract_id + i, **make_fields(extract_id, i))
        for extract_id in range(20)
        for i in range(2000)
    ]
    extracts = [
        {"extract_id": extract_id, "hospital_id": extract_id // 10, "headers": HEADERS}
        for extract_id in range(20)
    ]
    scores = score_extracts(
        make_dataframe(spark, "extracts", extracts),
        make_dataframe(spark, "birth_rows", rows),
    )
    assert_rows_equal(scores.filter("flagged").select("extract_id"), [(0,)])


@parametrize_queries("extract_anomaly_scores")
def test_every_extract_is_scored_and_few_are_flagged(result, data_dir):
    extracts = read_table_rows(data_dir, "extracts")
    assert sorted(row.extract_id for row in result.rows) == sorted(
        extract["extract_id"] for extract in extracts
    )
    assert all(
        row.score >= 0 and row.flagged == (row.keeps_contract and row.score > 5)
        for row in result.rows
    )
    assert sum(row.flagged for row in result.rows) <= 0.1 * len(extracts)


@parametrize_queries("extract_anomaly_scores")
@pytest.mark.parametrize("data_dir", ["sample_dir"], indirect=True)
def test_injected_faults_are_flagged_with_expected_signal(spark, result, data_dir):
    faults = {
        "implausible_peso_gramos": {"peso_gramos": 3.2},
        "null_edad_madre": {"edad_madre": "N/A"},
        "mother_35_or_older": {"edad_madre": "41", "edad_padre": "44"},
    }
    normal_extracts = sorted(
        (row for row in result.rows if row.keeps_contract and row.score < 3),
        key=lambda r: -r.row_count,
    )
    injected = {row.extract_id: signal for row, signal in zip(normal_extracts, faults)}
    rows = [
        row | faults.get(injected.get(row["extract_id"]), {})
        for row in read_table_rows(data_dir, "birth_rows")
    ]
    scores = score_extracts(
        read_table(spark, data_dir, "extracts"),
        make_dataframe(spark, "birth_rows", rows),
    )
    assert (
        injected.items()
        <= dict(
            scores.filter("flagged").select("extract_id", "signal").collect()
        ).items()
    )
