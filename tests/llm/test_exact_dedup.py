import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storkline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from tests.llm.support import (
    make_corpus,
    id_order,
    make_edge_case_rows,
    collect_passthrough_rows,
    make_prose,
    split_words,
)
from tests.support import assert_rows_equal

ROWS = [
    *make_edge_case_rows(),
    *[(doc_id, make_prose(1) + " " * (doc_id % 4)) for doc_id in range(100)],
    *[(3, make_prose(1) + "   ")] * 2,
    (None, make_prose(1) + "\t\t\t"),
    *[(doc_id, make_prose(doc_id // 2)) for doc_id in range(100, 160)],
    (200, "éé a"),
    (201, "é\x0bé\x0ca"),
    (202, "éé a"),
]


def ranked_duplicate_groups():
    groups = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: (-len(row[1] or ""), id_order(row[0]))):
        groups[
            hashlib.sha256("".join(split_words(row[1])).encode()).hexdigest()
        ].append(row)
    return groups


@pytest.mark.parametrize(
    "settings", [{}, {"counters": 4, "heavy_copies": 2}, {"heavy_copies": 10**6}]
)
def test_keeps_one_row_per_digest_regardless_of_heavy_hitter_settings(spark, settings):
    groups = ranked_duplicate_groups()
    documents = make_corpus(spark, ROWS)
    expected = [
        (doc_id, rows[0][0], len(rows), rank == 0, digest)
        for digest, rows in groups.items()
        for rank, (doc_id, _) in enumerate(rows)
    ]
    assert_rows_equal(find_exact_duplicates(documents, **settings), expected)
    assert_rows_equal(
        collect_passthrough_rows(drop_exact_duplicates(documents, **settings)),
        [rows[0] for rows in groups.values()],
    )


def test_finds_heavy_hitters_with_few_counters(spark):
    row_id = F.col("id")
    digest = (
        F.when(row_id % 3 == 0, "third")
        .when(row_id % 10 == 1, "fifteenth")
        .otherwise(row_id.cast("string"))
    )
    digests = spark.range(50_000).select(digest.alias("text_sha256"))
    frequent_digests = [
        value for (value,) in find_frequent_digests(digests, counters=96).collect()
    ]
    assert {"third", "fifteenth"} <= set(frequent_digests) and len(
        frequent_digests
    ) <= 96


def test_plan_has_no_python_udfs(spark, capsys):
    drop_exact_duplicates(make_corpus(spark, ROWS[-3:])).explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_empty_corpus_returns_no_rows(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).collect() == []
