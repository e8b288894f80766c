import pytest

from storkline.plans import all_queries
from tests.support import connect_duckdb, parametrize_queries

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


@parametrize_queries(*all_queries())
@pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)
def test_query_handles_empty_tables(result, query):
    summary_row_counts = {
        "column_profile": 16,
        "range_bounds_suggestion": 6,
        "contract_verdict": 1,
    }
    assert len(result.rows) == summary_row_counts.get(query, 0)
