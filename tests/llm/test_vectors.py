import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldtally.llm import queries
from fieldtally.llm.embedding_duplicates import (
    GraphSearchSettings,
    find_near_duplicate_vectors,
)
from fieldtally.llm.small_world import build_layers, search
from fieldtally.llm.top_k import quantize, top_inner_products
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import reference_connected_components, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [1.0, -math.inf]),
    (None, [1.0, 0.0]),
]


def brute_force_top_k(vectors, query_ids, k):
    def score(query_id, candidate_id):
        return max(
            -(2**63),
            min(
                2**63 - 1,
                sum(x * y for x, y in zip(vectors[query_id], vectors[candidate_id])),
            ),
        )

    for query_id in query_ids:
        ranked = sorted(
            (-score(query_id, candidate_id), candidate_id)
            for candidate_id in vectors
            if candidate_id != query_id
        )
        yield from (
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(ranked[:k], 1)
        )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_top_k_matches_brute_force_on_sample_vectors(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force_top_k(vectors, [n for n in vectors if n % 20 == 0], 20)
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)


@pytest.mark.parametrize(
    "shape",
    [{}, {"block_rows": 8, "shard_rows": 4000, "fan_in": 2}],
    ids=["flat", "tree"],
)
def test_breaks_ties_by_smallest_id_across_tiles_and_shards(spark, shape):
    values = np.random.default_rng(1).integers(-2, 3, (20_000, 4))
    vectors = dict(enumerate(values.tolist()))
    vectors |= {7: [], 14: [1], 21: [0] * 5 + [3], 28: [2**40] * 4, 35: [2**31 + 1] * 2}
    rows = [(n, [float(x) for x in vector]) for n, vector in vectors.items()]
    df = quantize(
        table(spark, [*rows, rows[0], (1, [9.0]), *INVALID_VECTORS], VECTORS_SCHEMA), 1
    )
    result = top_inner_products(
        df.filter("vec_id < 100 AND vec_id % 7 <= 0"), df, 50, **shape
    )
    assert_same_rows(result, brute_force_top_k(vectors, range(0, 100, 7), 50))


def test_handles_fewer_than_k_candidates_doubles_and_empty_tables(spark):
    df = table(spark, [(1, [0.5, 1.0]), (2, [-1.0, 0.25])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    result = top_inner_products(df.filter("vec_id = 1"), df, 5, exclude_own_id=False)
    assert collect_sorted_rows(result) == [(1, 1, 1, 1.25), (1, 2, 2, -0.25)]
    assert (
        collect_sorted_rows(top_inner_products(df, empty_df, 5))
        == collect_sorted_rows(top_inner_products(empty_df, df, 5))
        == []
    )


def test_graph_search_recall_improves_with_beam_width():
    rng = np.random.default_rng(2)
    vectors, query_vectors = (
        l2_normalize(rng.standard_normal((count, 24), np.float32))
        for count in (3000, 200)
    )
    layers = build_layers(vectors, 12, 48)
    ground_truth = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :10]
    narrow_hits, wide_hits = (
        (
            search(vectors, layers, query_vectors, beam)[:, :10, None]
            == ground_truth[:, None]
        ).sum()
        for beam in (10, 64)
    )
    assert [len(layer) for layer in layers] == [3000, 250, 20]
    assert narrow_hits < wide_hits and wide_hits / ground_truth.size > 0.95


def test_near_duplicates_in_dense_cluster_are_reachable():
    rng = np.random.default_rng(5)
    vectors = l2_normalize(rng.standard_normal((800, 64), np.float32))
    vectors[4::4] = l2_normalize(vectors[0] + 0.1 * vectors[4::4])
    neighbours = search(vectors, build_layers(vectors, 16, 48), vectors[::4], 32)
    assert np.mean(neighbours[:, 0] == np.arange(0, 800, 4)) > 0.98


def test_clusters_chains_and_near_threshold_pairs_match_brute_force(spark):
    rng = np.random.default_rng(3)

    def make_similar_vector(vector, cosine):
        noise = rng.standard_normal(len(vector))
        return cosine * vector + math.sqrt(1 - cosine**2) * l2_normalize(
            noise - (noise @ vector) * vector
        )

    vectors = list(l2_normalize(rng.standard_normal((700, 32))))
    vectors += [
        make_similar_vector(vectors[0], rng.uniform(0.92, 0.999)) for _ in range(400)
    ] + [vectors[1]] * 50
    vectors += [
        make_similar_vector(vectors[n], cosine)
        for n in range(1, 40)
        for cosine in (0.9001, 0.8999)
    ]
    for _ in range(15):
        vectors.append(make_similar_vector(vectors[-1], 0.93))
    adjacency = np.array(vectors) @ np.array(vectors).T >= 0.9
    component_ids = reference_connected_components(
        range(len(vectors)), lambda i, j: adjacency[i, j]
    )

    rows = [(n, (vector * 2.0 ** (n % 3)).tolist()) for n, vector in enumerate(vectors)]
    settings = GraphSearchSettings(shard_rows=450, first_beam=3, least_recall=0.995)
    result = find_near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA), settings)
    assert_same_rows(
        result.drop("recall"),
        [
            (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
            for n in component_ids
        ],
    )
    assert min(collect_sorted_rows(result, "recall")) >= (0.995,)


def test_near_duplicate_detection_handles_edge_case_vectors(spark):
    rows = [
        (1, [3.0]),
        (1, [3.0]),
        (2, [1e300, 1e299]),
        (3, [1e-300, 0.0, 0.0]),
        (4, [0.0, 1.0]),
        (4, [1.0, 0.0]),
    ]
    rows += [(5, [0.0, 0.0]), (6, [0.0, 0.0]), (7, []), *INVALID_VECTORS]
    result = find_near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA), GraphSearchSettings(shard_rows=1)
    ).drop("recall")
    singletons = [(n, 0, n, True) for n in (None, -4, -3, -2, -1, 4, 4, 5, 6, 7)]
    assert_same_rows(
        result,
        [
            *singletons,
            (1, 2, 1, True),
            (1, 2, 1, True),
            (2, 2, 1, False),
            (3, 2, 1, False),
        ],
    )
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA))
        )
        == []
    )
