"""Key-based upserts into a committed table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.storage.scratch import scratch_scope, stage
from storkline.storage.table import Table


@scratch_scope()
def merge(
    table: Table,
    arrivals: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    notes: dict | None = None,
) -> None:
    """Upsert `arrivals`, replacing each incoming key's rows with the result of `resolve` on its existing and new rows.

    Only rows for incoming keys are written, in a single commit, and `resolve` must return at least one row per key.
    Runs are sorted by key, so the scan skips row groups outside the incoming min/max range of the first key column.
    Concurrent merges into the same table are not supported.
    """
    head = table.commits.head()
    key_cols = list(table.key)
    if head:
        arrivals, first_key_field = stage(arrivals), arrivals.schema[key_cols[0]]
        bounds = arrivals.agg(
            *[agg_fn(first_key_field.name).cast("string") for agg_fn in (F.min, F.max)]
        ).first()
        in_range = F.col(first_key_field.name).between(
            *[F.lit(x).cast(first_key_field.dataType) for x in bounds]
        )
        keys_df = arrivals.select(*key_cols).distinct()
        existing_df = table.read_runs(
            head["runs"],
            lambda df: df.filter(in_range).join(keys_df, key_cols, "left_semi"),
        )
        arrivals = existing_df.unionByName(arrivals, allowMissingColumns=True)
    table.commit(
        table.write(resolve(arrivals)), notes=notes, upon=head["runs"] if head else ()
    )
