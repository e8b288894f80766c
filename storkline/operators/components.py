"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.storage.scratch import stage

# Number of Arrow batches a task processes at a time: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node, indexed from 0, with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propose a label for each node in a chunk of edges: the node with the smallest hash in its local component."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        src, dst, src_hash, dst_hash = map(
            np.asarray, pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoint_indices = np.unique(
            np.concatenate([src, dst]), return_index=True, return_inverse=True
        )
        hashes = np.concatenate([src_hash, dst_hash])[first_indices]
        hash_order = np.argsort(hashes)
        roots = hash_order[
            min_component_labels(
                *np.argsort(hash_order)[endpoint_indices].reshape(2, -1), len(nodes)
            )
        ]
        yield pa.record_batch(
            {"node": nodes[hash_order], "name": nodes[roots], "hash": hashes[roots]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for an undirected graph given as an edge list of two bigint columns.

    Each component is labelled with one of its node ids. Nodes with only self-loops are excluded.

    In each iteration, every node takes the lowest-hash label proposed by any task, and nodes with the same label
    are contracted. This shrinks any graph, including long chains, by a constant factor even if no task sees two
    adjacent edges. The number of iterations is therefore at most logarithmic, and no task has to collect all of
    a node's neighbours.
    """
    edges = stage(edges.toDF("node", "other").filter("node != other").distinct())
    label_mappings = []
    while not edges.isEmpty():
        hashed = edges.select(
            "*",
            *[
                F.xxhash64(F.lit(len(label_mappings)), endpoint)
                for endpoint in edges.columns
            ],
        )
        proposed_labels = hashed.mapInArrow(
            _propose_labels, "node bigint, name bigint, hash bigint"
        )
        mapping = stage(
            proposed_labels.groupBy("node").agg(
                F.min_by("name", "hash").alias("component")
            )
        )
        label_mappings.append(mapping)
        edges = stage(
            edges.join(mapping.toDF("node", "one"), "node")
            .join(mapping.toDF("other", "two"), "other")
            .filter("one != two")
            .select(
                F.least("one", "two").alias("node"),
                F.greatest("one", "two").alias("other"),
            )
            .distinct()
        )

    components = (
        label_mappings.pop() if label_mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(label_mappings):
        resolved = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
