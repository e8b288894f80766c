import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from storkline.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from tests.llm.support import (
    ascii_lower,
    make_corpus,
    id_order,
    make_edge_case_rows,
    collect_passthrough_rows,
    make_prose,
    split_words,
)
from tests.support import assert_rows_equal


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def simhash(text):
    words = split_words(ascii_lower(text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1 if words else 0))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def brute_force_groups(fingerprints, max_distance):
    group_by_fingerprint = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(group_by_fingerprint, 2):
        if (
            left ^ right
        ).bit_count() <= max_distance and right not in group_by_fingerprint[left]:
            merged = group_by_fingerprint[left] | group_by_fingerprint[right]
            group_by_fingerprint.update(dict.fromkeys(merged, merged))
    return group_by_fingerprint


@pytest.mark.parametrize(
    ("max_distance", "crowded_shard"), [(2, 256), (2, 3), (1, 3), (3, 8), (0, 256)]
)
def test_connected_components_match_brute_force(
    spark, many_borders, max_distance, crowded_shard
):
    rng, fingerprints = random.Random(max_distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(12))]:
        flippable_bits = rng.sample(range(64), rng.choice([12, 24, 64]))
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5)))
            for _ in range(25)
        }

    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": [to_signed_int64(value) for value in fingerprints]})
    )
    rows = fingerprint_components(
        fingerprints_df, max_distance, crowded_shard
    ).collect()
    actual_groups = {
        frozenset(
            value % 2**64 for value, row_component in rows if row_component == component
        )
        for _, component in rows
    }
    assert actual_groups == {
        group
        for group in brute_force_groups(fingerprints, max_distance).values()
        if len(group) > 1
    }


def test_groups_and_deduplicated_rows_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *[
            (doc_id, f"{make_prose(doc_id % 3, 600)} edit{doc_id}")
            for doc_id in range(40)
        ],
    ]
    rows += [
        (None, make_prose(0, 600).upper()),
        *[(doc_id, make_prose(9)) for doc_id in range(50, 90)],
    ]
    fingerprints = [simhash(text) for _, text in rows]
    group_by_fingerprint = brute_force_groups(fingerprints, 2)
    first_row_by_group = {}
    for row, value in sorted(
        zip(rows, fingerprints), key=lambda pair: id_order(pair[0][0])
    ):
        first_row_by_group.setdefault(group_by_fingerprint[value], row)
    assert any(len(group) > 2 for group in first_row_by_group)

    documents = make_corpus(spark, rows)
    expected = [
        (
            doc_id,
            to_signed_int64(value),
            first_row_by_group[group_by_fingerprint[value]][0],
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert_rows_equal(near_duplicate_groups(documents), expected)
    assert_rows_equal(
        collect_passthrough_rows(drop_near_duplicates(documents)),
        first_row_by_group.values(),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []
