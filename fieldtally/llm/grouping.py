"""Salted joins and connected components for duplicate groups, whose sizes may be heavily skewed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.components import component_roots

_NUM_SALTS = 64
_EDGES_PER_BATCH = 2_000_000


def hash_bucket(column: str, num_buckets: Column | int, salt: str = "") -> Column:
    """Assign each row to one of `num_buckets` uniform buckets by hashing `column`."""
    return F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(num_buckets)).cast("int")


def salt_bitmask(member_col: str) -> Column:
    """Aggregate a bitmask of which of the 64 salt values a group's members use, for `salted_join`."""
    return F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), hash_bucket(member_col, _NUM_SALTS)
        )
    ).alias("lanes")


def salted_join(
    members: DataFrame,
    groups: DataFrame,
    join_key: str,
    member_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each member to its group's row, salting the join key to handle skew.

    A large group is spread across all salt values. A group's row is replicated only for the salts in its
    `salt_bitmask`, so salting adds no overhead for small groups.
    """
    replicated = groups.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    salted_groups = replicated.filter("getbit(lanes, lane) = 1").drop("lanes")
    return (
        members.withColumn("lane", hash_bucket(member_col, _NUM_SALTS))
        .join(salted_groups, [join_key, "lane"], how)
        .drop("lane")
    )


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find forest in place. Before and after, each node points directly at its tree's minimum."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between the ids `node` and `root`, return each node with the minimum id in its component.

    The minimum id itself has no row. Each task first contracts its local edges, so the
    distributed steps only have to resolve paths that cross tasks.
    """
    rebalanced = edges.select("node", "root").hint("rebalance", "root")
    return component_roots(
        rebalanced.mapInArrow(_contract_edges, "node bigint, root bigint")
    )


def with_component_id(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add `component_id` from the result of `connected_components`. An isolated node is its own component."""
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component_id", F.coalesce("root", node_col)).drop("root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_BATCH:
            yield _to_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    union_edges(roots, *endpoints.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
