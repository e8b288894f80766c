"""Deterministic record linkage for rows that describe the same birth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.functions.dates import birth_date
from storkline.functions.names import normalize_label
from storkline.operators.components import connected_components
from storkline.operators.conform import conform
from storkline.operators.skew import join_summary
from storkline.register import CERTIFICATE
from storkline.storage.scratch import stage

# Rows that match on all of these columns describe the same birth, even if their certificates differ.
MATCH_KEY = ["id_madre", "birth_date", "sexo", "peso_gramos"]
_NODE_KEY = ["node", "certified"]


def _assign_nodes(records: DataFrame) -> DataFrame:
    """Assign each row a graph `node` and the `anchor` it links to: the minimum certificate with the same match key.

    The node is the row's certificate, falling back to its anchor. If both are null, `certified` is false and
    the node is the minimum row id with the same match key.
    """
    certificate = F.col(CERTIFICATE)
    needs_linking = (F.min(certificate) != F.max(certificate)) | (
        F.count(certificate) < F.count("*")
    )
    linking_keys = (
        records.dropna(subset=MATCH_KEY)
        .groupBy(*MATCH_KEY)
        .agg(
            F.min(certificate).alias("anchor"),
            F.min("row_id").alias("first_row_id"),
            (needs_linking & (F.count("*") > 1)).alias("bridges"),
        )
        .filter("bridges")
    )
    return join_summary(records, linking_keys, MATCH_KEY).select(
        "row_id",
        F.coalesce(certificate, "anchor", "first_row_id", "row_id").alias("node"),
        F.coalesce(certificate, "anchor").isNotNull().alias("certified"),
        "anchor",
    )


def _resolve_birth_ids(row_nodes: DataFrame) -> DataFrame:
    """Map each node to a `birth_id`, skipping the common case of unlinked single-row nodes."""
    components = connected_components(row_nodes.select("node", "anchor")).withColumn(
        "certified", F.lit(True)
    )
    nodes = stage(
        row_nodes.groupBy(*_NODE_KEY)
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("rows"))
        .join(components, _NODE_KEY, "left")
        .filter("rows > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "node"))
    )
    births = nodes.groupBy("component", "certified").agg(
        F.min("first_row_id").alias("birth_id"),
        F.sum("rows").alias("linked_rows"),
        F.count_if("certified").alias("certificates"),
    )
    return join_summary(nodes, births, ["component", "certified"])


def link_records(records: DataFrame) -> DataFrame:
    """Like `link_births`, for records that already have certificate and MATCH_KEY columns and are cheap to scan twice.

    Graph nodes are certificates rather than rows, and only the rare match keys that span certificates produce edges,
    one per certificate. Connected components therefore runs on a small fraction of the data, with no pairwise join.
    """
    row_nodes = stage(_assign_nodes(records))
    return join_summary(row_nodes, _resolve_birth_ids(row_nodes), _NODE_KEY).select(
        "row_id",
        F.coalesce("birth_id", "row_id").alias("birth_id"),
        F.coalesce("linked_rows", F.lit(1)).alias("linked_rows"),
        F.coalesce("certificates", F.col("certified").cast("bigint")).alias(
            "certificates"
        ),
    )


def link_births(raw: DataFrame) -> DataFrame:
    """Assign each row a `birth_id`: the minimum row id among all rows transitively linked to it.

    Rows are linked by a shared certificate, or by the same mother, birth date, sex and weight.
    """
    records = conform(raw).withColumns(
        {
            "birth_date": birth_date(F.col("fecha_nacimiento")),
            "sexo": normalize_label(F.col("sexo")),
        }
    )
    return link_records(stage(records.select("row_id", CERTIFICATE, *MATCH_KEY)))
