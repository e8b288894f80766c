"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from storkline.storage.filesystem import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing `scratch_scope`, or else the application, exits."""
    temp_dir = TemporaryFolder(spark, _shared_folder(spark))
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in a block or function. Its results must not read from them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `df` to a temporary Parquet table and read it back, by default in the same session.

    The table survives executor loss, truncates the lineage, allows column pruning downstream, and gives the
    optimizer accurate size statistics, so it is broadcast only if it is actually small.
    """
    spark = spark or df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
