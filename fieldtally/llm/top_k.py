"""Exact top-k maximum inner product search.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each task
multiplies one block by one shard, tile by tile, and selects each query's top candidates without a full
sort. The per-shard results are then merged by tree aggregation. Nothing is broadcast, so both inputs
can be any size, and no rows are generated for discarded pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fieldtally.llm.arrays import list_array, lengths_to_offsets
from fieldtally.llm.grouping import hash_bucket
from fieldtally.llm.inputs import select_valid_vectors, vectors_to_matrix

_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_rows: int = 16_384,
    shard_rows: int = 16_384,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. If both embeddings are integral, scores are exact integers
    clamped to the 64-bit range. Otherwise they are doubles. Ties are broken by the smaller id.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are deduplicated
    by id, keeping the vector that sorts first. Shorter vectors are zero-padded. If either input is empty,
    the result is empty. The last three arguments only tune execution.
    """
    if min(k, block_rows, shard_rows, fan_in - 1) < 1:
        raise ValueError("k and the sizes must be positive, and fan_in at least 2")
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    sql_type = "bigint" if is_integral else "double"
    num_candidates = candidates.count()
    min_shards = min(
        candidates.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_candidates / _TILE_CANDIDATES),
    )
    num_shards = max(math.ceil(num_candidates / shard_rows), min_shards, 1)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)

    def assign_partitions(
        df: DataFrame, is_query: bool, block: Column, shard: Column
    ) -> DataFrame:
        vector = F.col("embedding").cast(f"array<{sql_type}>").alias("embedding")
        return select_valid_vectors(df).select(
            block.alias("block"),
            shard.alias("shard"),
            F.lit(is_query).alias("is_query"),
            "vec_id",
            vector,
        )

    rows = assign_partitions(
        queries, True, hash_bucket("vec_id", num_blocks), _explode_range(num_shards)
    ).union(
        assign_partitions(
            candidates,
            False,
            _explode_range(num_blocks),
            hash_bucket("vec_id", num_shards),
        )
    )
    # `tie` is the bitwise NOT of the id, so a single descending sort orders by score descending, then id ascending.
    top_k = (
        rows.withColumn("cell", F.col("block") * num_shards + F.col("shard"))
        .repartitionById(num_blocks * num_shards, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _search_cell(
                cell, k, exclude_own_id, np.int64 if is_integral else np.float64
            ),
            f"query_id bigint, shard int, best array<struct<score: {sql_type}, tie: bigint>>",
        )
    )
    merged = F.slice(
        F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k
    ).alias("best")
    while num_shards > 1:
        top_k = top_k.groupBy(
            "query_id", F.expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged)
        num_shards = math.ceil(num_shards / fan_in)
    return top_k.selectExpr(
        "query_id", "posexplode(best) AS (place, found)"
    ).selectExpr("query_id", "place + 1 AS rank", "~found.tie AS vec_id", "found.score")


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and `embedding`, with each component x quantized to floor(scale * x).

    Results are clamped to the 64-bit integer range. Non-finite components become null.
    """

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x * float(scale)))

    return embeddings.select(
        "vec_id",
        F.transform(F.col("embedding").cast("array<double>"), quantize_component).alias(
            "embedding"
        ),
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _search_cell(cell: pa.Table, k: int, exclude_own_id: bool, dtype: type) -> pa.Table:
    vectors = vectors_to_matrix(cell["embedding"], dtype)
    ids = cell["vec_id"].to_numpy()
    order = np.argsort(ids)
    is_query = cell["is_query"].to_numpy()[order]
    query_idx = order[is_query]
    candidate_idx = order[~is_query]

    # Keep one extra candidate in case a self-match has to be removed from the top k.
    num_kept = min(k + exclude_own_id, len(candidate_idx))
    best_scores = np.empty((len(query_idx), num_kept), dtype)
    best_ids = np.empty((len(query_idx), num_kept), np.int64)
    for query_start in range(0, len(query_idx), _TILE_QUERIES):
        query_slice = slice(query_start, query_start + _TILE_QUERIES)
        query_tile = vectors[query_idx[query_slice]]
        scores = best_scores[query_slice, :0]
        match_ids = best_ids[query_slice, :0]
        for candidate_start in range(0, len(candidate_idx), _TILE_CANDIDATES):
            tile_idx = candidate_idx[
                candidate_start : candidate_start + _TILE_CANDIDATES
            ]
            scores = np.hstack([scores, _inner_products(query_tile, vectors[tile_idx])])
            match_ids = np.hstack(
                [
                    match_ids,
                    np.broadcast_to(ids[tile_idx], (len(query_tile), len(tile_idx))),
                ]
            )
            mask = _top_k_mask(scores, min(num_kept, scores.shape[1]))
            scores = scores[mask].reshape(len(query_tile), -1)
            match_ids = match_ids[mask].reshape(len(query_tile), -1)
        ranking = np.lexsort((~match_ids, scores))[:, ::-1]
        best_scores[query_slice] = np.take_along_axis(scores, ranking, axis=1)
        best_ids[query_slice] = np.take_along_axis(match_ids, ranking, axis=1)

    output_mask = (best_ids != ids[query_idx, None]) | (not exclude_own_id)
    output_mask &= output_mask.cumsum(axis=1) <= k
    entries = pa.StructArray.from_arrays(
        [best_scores[output_mask], ~best_ids[output_mask]], ["score", "tie"]
    )
    best = list_array(entries, lengths_to_offsets(output_mask.sum(axis=1)))
    return pa.table(
        {
            "query_id": ids[query_idx],
            "shard": cell["shard"][: len(query_idx)],
            "best": best,
        }
    )


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    if queries.dtype == np.float64:
        with np.errstate(over="ignore", invalid="ignore"):
            return np.fmax(left @ right.T, -np.inf)
    # float64 is fastest and is exact while all sums stay below 2 ** 53. Otherwise use arbitrary-precision Python ints.
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ candidates.astype(object).T, -(2**63), 2**63 - 1
    ).astype(np.int64)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest scores in each row, preferring the leftmost on ties."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    return above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    )
