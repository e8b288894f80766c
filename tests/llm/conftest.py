import pytest


@pytest.fixture
def many_borders(spark):
    """Use tiny Arrow batches and disable AQE coalescing so groups of rows span batch and partition boundaries."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
