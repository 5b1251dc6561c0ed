"""Near-duplicate vector detection by cosine similarity, using one small-world graph per shard.

1. Identical vectors are deduplicated into one node. Nodes are hash-partitioned into shards, which also splits clusters.
2. Each shard builds its graph and audits its recall. Probes are placed at the threshold distance from a sample
   of its vectors, where an edge is hardest to find, and the beam width is doubled until they reach the target
   recall relative to brute force.
3. Every vector queries every shard. Two shards query each other in one task, so an edge counts for both
   endpoints if either finds it. Similarities are verified in double precision.
4. A beam that is at least half full of matches is saturated and may miss others. That query falls back to brute
   force over the shard, so the edge count is not capped. Tasks emit only counts and a spanning forest, never the pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import list_array, lengths_to_offsets, splitmix64_finalize
from fieldtally.llm.grouping import (
    connected_components,
    salted_join,
    salt_bitmask,
    hash_bucket,
    union_edges,
    with_component_id,
)
from fieldtally.llm.inputs import select_valid_vectors, vectors_to_matrix
from fieldtally.llm.small_world import (
    build_layers,
    cosine_similarities,
    layer_sizes,
    search,
)
from fieldtally.runtime import materialize

_MIN_SHARD_ROWS = 1024
_ROWS_PER_BATCH = 128

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GraphSearchSettings:
    """The cosine similarity threshold and the parameters for graph construction and the recall audit.

    A shard has up to about `shard_rows` vectors, and a task holds two shards. The cost scales with the
    vector count times the shard count, so make shards as large as memory allows.
    """

    threshold: float = 0.9
    shard_rows: int = 32_768
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    audit_probes: int = 512
    least_recall: float = 0.98

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.least_recall <= 1):
            raise ValueError(
                f"The threshold must lie in (0, 1] and the recall in [0, 1]: {self}"
            )
        if (
            min(
                self.shard_rows,
                self.degree - 1,
                self.build_beam,
                self.first_beam,
                self.audit_probes,
            )
            < 1
        ):
            raise ValueError(
                f"Sizes must be positive, and the degree at least 2: {self}"
            )


class _Shard(NamedTuple):
    units: np.ndarray
    layers: list[np.ndarray]
    beam: int


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: GraphSearchSettings = GraphSearchSettings()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the minimum reachable id), `kept` and `recall` for each input row.

    `n_links` counts the other ids found with a cosine similarity at or above the threshold; there are no false
    positives. `recall` is the value measured by the audit of the vector's shard.

    A vector that is null, empty or zero, or has a null or non-finite element, has no edges and a null
    recall. The same applies to a row with a null id, which is kept with a null `component_id`. Rows that share
    an id count once, using the vector that sorts first, and all get its result. Shorter vectors are
    zero-padded. Empty input returns an empty result.
    """
    valid_vectors = select_valid_vectors(embeddings).withColumn(
        "embedding", F.col("embedding").cast("array<double>")
    )
    digest = F.unhex(F.sha2(F.to_json("embedding"), 256))
    vectors = materialize(
        valid_vectors.filter(F.exists("embedding", lambda x: x != 0)).withColumn(
            "digest", digest
        )
    )
    nodes = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
        salt_bitmask("vec_id"),
    )
    num_vectors = vectors.count()
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        num_vectors // _MIN_SHARD_ROWS,
    )
    num_shards = max(math.ceil(num_vectors / settings.shard_rows), parallelism, 1)

    graphs = materialize(_build_graphs(nodes, num_shards, settings))
    matches = materialize(_query_graphs(graphs, num_shards, settings))
    with_edge_counts = graphs.join(
        matches.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    node_results = with_component_id(
        with_edge_counts, "node", connected_components(matches)
    ).selectExpr(
        "digest",
        "lanes",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "component_id",
        "recall",
    )
    vector_results = salted_join(
        vectors.select("vec_id", "digest"), node_results, "digest", "vec_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return (
        embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"))
        .join(vector_results, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            "recall",
        )
    )


def _build_graphs(
    nodes: DataFrame, num_shards: int, settings: GraphSearchSettings
) -> DataFrame:
    """Add `shard`, `place` (index within the shard), `links` (neighbors, layer by layer), `beam` and `recall`."""
    sharded = nodes.withColumn(
        "shard", hash_bucket("node", num_shards)
    ).repartitionById(num_shards, "shard")
    schema = ", ".join(
        [
            *map(" ".join, sharded.dtypes),
            "place bigint, links array<int>, beam bigint, recall double",
        ]
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _build_graph(shard, settings), schema
    )


def _query_graphs(
    graphs: DataFrame, num_shards: int, settings: GraphSearchSettings
) -> DataFrame:
    """Search each shard pair and return its matched nodes: `node`, `n_links` and a `root` in the same component."""
    shard_pairs = (
        graphs.drop("digest", "lanes", "recall")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
        .withColumns(
            {
                "low": F.least("shard", "other"),
                "high": F.greatest("shard", "other").cast("bigint"),
            }
        )
        .withColumn("meeting", F.expr("int(high * (high + 1) div 2 + low)"))
        .drop("other", "low", "high")
        .repartitionById(num_shards * (num_shards + 1) // 2, "meeting")
    )
    schema = "node bigint, n_links bigint, root bigint"
    return shard_pairs.groupBy("meeting").applyInArrow(
        lambda shard_pair: _link_shards(shard_pair, settings), schema
    )


def _unit_vectors(nodes: pa.Table) -> np.ndarray:
    vectors = vectors_to_matrix(nodes["embedding"], np.float64)
    # Scaling by a power of two is exact, and prevents overflow and underflow when the elements are squared.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_graph(nodes: pa.Table, settings: GraphSearchSettings) -> pa.Table:
    nodes = nodes.take(
        np.argsort(splitmix64_finalize(nodes["node"].to_numpy().view(np.uint64)))
    )
    unit_vectors = _unit_vectors(nodes)
    layers = build_layers(
        unit_vectors.astype(np.float32), settings.degree, settings.build_beam
    )
    beam_width, recall = _tune_beam_width(
        _Shard(unit_vectors, layers, settings.first_beam), settings
    )

    node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
    neighbors = np.vstack(layers)[np.argsort(node_indices, kind="stable")]
    graph_columns = {
        "place": np.arange(len(nodes)),
        "links": list_array(
            neighbors.ravel(),
            lengths_to_offsets(np.bincount(node_indices) * neighbors.shape[1]),
        ),
        "beam": np.full(len(nodes), beam_width),
        "recall": np.full(len(nodes), recall),
    }
    return pa.table(dict(zip(nodes.column_names, nodes.columns)) | graph_columns)


def _tune_beam_width(shard: _Shard, settings: GraphSearchSettings) -> tuple[int, float]:
    """Double the shard's beam width until the mean recall per probe meets the target. Return the width and recall."""
    rng = np.random.default_rng(0)
    origins = shard.units[rng.integers(len(shard.units), size=settings.audit_probes)]
    orthogonal = rng.standard_normal(origins.shape)
    orthogonal -= origins * (orthogonal * origins).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    angle = 0.999 * math.acos(settings.threshold)
    probes = math.cos(angle) * origins + math.sin(angle) * orthogonal

    exact_counts = np.zeros(len(probes))
    for rows, _ in _find_edges_brute_force(
        probes,
        np.arange(len(probes)),
        shard.units,
        np.arange(len(shard.units)),
        settings.threshold,
    ):
        exact_counts += np.bincount(rows, minlength=len(probes))
    while True:
        (rows, _), saturated = _find_edges_by_beam_search(
            probes, shard, settings.threshold
        )
        found_counts = np.where(
            saturated, exact_counts, np.bincount(rows, minlength=len(probes))
        )
        recall = (
            float(
                np.mean(found_counts[exact_counts > 0] / exact_counts[exact_counts > 0])
            )
            if exact_counts.any()
            else 1.0
        )
        if recall >= settings.least_recall or saturated.all():
            return shard.beam, recall
        shard = shard._replace(beam=2 * shard.beam)


def _find_edges_by_beam_search(
    queries: np.ndarray, shard: _Shard, threshold: float
) -> tuple[Pairs, np.ndarray]:
    """Return the verified (query, node) pairs from beam search, and a mask of the queries that need brute force."""
    if shard.beam >= len(shard.units):
        return (np.empty(0, int), np.empty(0, int)), np.ones(len(queries), bool)
    nearest = search(
        shard.units.astype(np.float32),
        shard.layers,
        queries.astype(np.float32),
        shard.beam,
    )
    is_match = nearest >= 0
    for start in range(0, len(queries), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        is_match[batch] &= (
            cosine_similarities(shard.units, nearest[batch], queries[batch])
            >= threshold
        )
    return (np.nonzero(is_match)[0], nearest[is_match]), 2 * is_match.sum(
        axis=1
    ) >= shard.beam


def _find_edges_brute_force(
    left: np.ndarray,
    left_rows: np.ndarray,
    right: np.ndarray,
    right_rows: np.ndarray,
    threshold: float,
) -> Iterator[Pairs]:
    """Yield all edges between the selected rows of two matrices, in batches."""
    right = right[right_rows].T
    for start in range(0, len(left_rows) if len(right_rows) else 0, _ROWS_PER_BATCH):
        batch_rows = left_rows[start : start + _ROWS_PER_BATCH]
        src, dst = np.nonzero(left[batch_rows] @ right >= threshold)
        yield batch_rows[src], right_rows[dst]


def _find_edges_between_shards(
    left: _Shard, right: _Shard, threshold: float
) -> Iterator[Pairs]:
    """Yield the distinct (left node, right node) pairs found by searching in either direction."""
    forward, saturated_left = _find_edges_by_beam_search(left.units, right, threshold)
    backward, saturated_right = (
        (forward, saturated_left)
        if left is right
        else _find_edges_by_beam_search(right.units, left, threshold)
    )
    src, dst = np.unique(np.hstack([forward, backward[::-1]]), axis=1)
    unsaturated = ~saturated_left[src] & ~saturated_right[dst]
    yield src[unsaturated], dst[unsaturated]
    yield from _find_edges_brute_force(
        left.units,
        np.flatnonzero(saturated_left),
        right.units,
        np.arange(len(right.units)),
        threshold,
    )
    yield from _find_edges_brute_force(
        left.units,
        np.flatnonzero(~saturated_left),
        right.units,
        np.flatnonzero(saturated_right),
        threshold,
    )


def _link_shards(nodes: pa.Table, settings: GraphSearchSettings) -> pa.Table:
    nodes = nodes.sort_by([("shard", "ascending"), ("place", "ascending")])
    unit_vectors = _unit_vectors(nodes)
    neighbors = vectors_to_matrix(nodes["links"], np.int32, -1)
    ids = nodes["node"].to_numpy()
    copy_counts = nodes["copies"].to_numpy()

    def load_shard(start: int, stop: int) -> _Shard:
        by_layer = neighbors[start:stop].reshape(stop - start, -1, 2 * settings.degree)
        layers = [
            by_layer[:size, level].copy()
            for level, size in enumerate(layer_sizes(stop - start, settings.degree))
        ]
        return _Shard(unit_vectors[start:stop], layers, nodes["beam"][start].as_py())

    right_offset = np.flatnonzero(nodes["place"].to_numpy() == 0)[-1]
    right = load_shard(right_offset, len(nodes))
    shard_id = nodes["shard"][0].as_py()
    # If the group holds only one shard, it is paired either with itself or with an empty shard.
    is_self_pair = nodes["meeting"][0].as_py() == shard_id * (shard_id + 3) // 2
    edges = _find_edges_between_shards(
        load_shard(0, right_offset) if right_offset else right,
        right,
        settings.threshold,
    )

    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for src, dst in edges if right_offset or is_self_pair else ():
        upper_triangle = src < dst + right_offset
        src = src[upper_triangle]
        dst = dst[upper_triangle] + right_offset
        np.add.at(n_links, src, copy_counts[dst])
        np.add.at(n_links, dst, copy_counts[src])
        union_edges(roots, src, dst)
    return pa.table({"node": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )
