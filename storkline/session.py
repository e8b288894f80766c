"""SparkSession factory for the CLI and interactive use. All jobs also run on a caller-provided session."""

from pyspark.sql import SparkSession


def get_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession, using local mode if `local_cores` is set and the submitted master otherwise."""
    config = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column operation triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if local_cores:
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": local_cores,
            # In local mode, task startup, file opens and directory listings are cheaper than Spark's defaults assume.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": 4096,
        }
    return (
        SparkSession.builder.appName("storkline")
        .config(map=config | (settings or {}))
        .getOrCreate()
    )
