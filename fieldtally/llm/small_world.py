"""HNSW graph for one shard of unit vectors, with batched construction and search.

See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using Hierarchical
Navigable Small World Graphs" (TPAMI 2020). Vectors are expected in random order, and each layer holds a
prefix of the nodes in the layer below. A layer is a matrix with one adjacency list per row, padded with -1.
"""

import numpy as np

_QUERIES_PER_BATCH = 512
_NODES_PER_BATCH = 256
# Large enough to rank a penalized cosine similarity below all unpenalized ones.
_DIVERSITY_PENALTY = 4
# A beam entry is packed into an int64 that sorts by distance: 32 distance bits, the node id and an "expanded" bit.
_EMPTY_SLOT = np.iinfo(np.int64).max


def layer_sizes(n_nodes: int, degree: int) -> list[int]:
    """Return the number of nodes in each layer, bottom layer first."""
    sizes = [n_nodes]
    while sizes[-1] >= 2 * degree:
        sizes.append(sizes[-1] // degree)
    return sizes


def build_layers(vectors: np.ndarray, degree: int, beam_width: int) -> list[np.ndarray]:
    """Build the graph layers. Per layer, a node selects up to `degree` neighbours and stores up to twice as many."""
    layers = [
        np.full((size, 2 * degree), -1, np.int32)
        for size in layer_sizes(len(vectors), degree)
    ]
    for start in range(0, len(vectors), _NODES_PER_BATCH):
        batch = np.arange(
            start, min(start + _NODES_PER_BATCH, len(vectors)), dtype=np.int32
        )
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(layers):
            nodes = batch[batch < len(layer)]
            nearest = _search_layer(
                vectors, layer, vectors[batch], nearest, beam_width if len(nodes) else 1
            )
            if len(nodes):
                # Nodes in the same batch cannot reach each other through the graph yet, so compare them directly.
                batch_knn = nodes[
                    np.argsort(-vectors[nodes] @ vectors[nodes].T, axis=1)[
                        :, : degree + 1
                    ]
                ]
                candidates = (
                    np.hstack([nearest[: len(nodes)], batch_knn])
                    if start
                    else np.tile(nodes, (len(nodes), 1))
                )
                layer[nodes, :degree] = _select_diverse_neighbours(
                    vectors, nodes, candidates, degree
                )
                _add_reverse_edges(vectors, layer, nodes, degree)
    return layers


def search(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return each query's `beam_width` approximate nearest neighbours, nearest first and padded with -1."""
    neighbours = np.empty((len(queries), beam_width), np.int32)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries[start : start + _QUERIES_PER_BATCH]
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(layers):
            nearest = _search_layer(
                vectors, layer, batch, nearest, beam_width if layer is layers[0] else 1
            )
        neighbours[start : start + len(batch)] = nearest
    return neighbours


def cosine_similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity between each query and each node in the corresponding row of `nodes`."""
    return np.matmul(vectors.take(nodes, axis=0), queries[:, :, None])[:, :, 0]


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run beam search on one layer, expanding each query's nearest unexpanded node until none remain."""
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = True
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    active = np.arange(len(queries))
    frontier = entry_points
    while len(active):
        distances = np.maximum(
            1 - cosine_similarities(vectors, frontier, queries[active]), 0
        )
        beam_entries = distances.view(np.int32).astype(np.int64) << 32 | frontier << 1
        beam_entries[visited[active[:, None], frontier]] = _EMPTY_SLOT
        visited[active[:, None], frontier] = True
        beam_entries = np.sort(np.hstack([beams[active], beam_entries]), axis=1)[
            :, :beam_width
        ]

        nearest_unexpanded = np.arange(len(active)), (beam_entries & 1).argmin(axis=1)
        selected = beam_entries[nearest_unexpanded]
        beam_entries[nearest_unexpanded] |= 1
        beams[active] = beam_entries
        has_unexpanded = selected & 1 == 0
        active = active[has_unexpanded]
        frontier = layer[selected[has_unexpanded].astype(np.int32) >> 1]
    return beams.astype(np.int32) >> 1


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select up to `k` neighbours, nearest first, penalizing any closer to a selected neighbour than to the node.

    This stops a dense cluster from taking all edges of nearby nodes. If such candidates were pruned instead,
    near duplicates would link only to their original, which has no capacity for reverse edges to all of them.
    """
    scores = cosine_similarities(vectors, candidates, vectors[nodes])
    scores[(candidates < 0) | (candidates == nodes[:, None])] = -np.inf
    candidate_vectors = vectors.take(candidates, axis=0)
    rows = np.arange(len(nodes))
    pairwise_similarities = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    selected = np.full((len(nodes), k), -1, np.int32)
    for slot in range(k):
        best = scores.argmax(axis=1)
        selected[:, slot] = np.where(
            scores[rows, best] > -np.inf, candidates[rows, best], -1
        )
        scores[
            (pairwise_similarities[rows, best] > scores) & (scores >= -1)
        ] -= _DIVERSITY_PENALTY
        scores[candidates == selected[:, [slot]]] = -np.inf
    return selected


def _add_reverse_edges(
    vectors: np.ndarray, layer: np.ndarray, new_nodes: np.ndarray, degree: int
) -> None:
    """Add an edge back to each new node from its neighbours. Nodes that exceed capacity reselect their neighbours."""
    sources = np.repeat(new_nodes, degree)
    targets = layer[new_nodes, :degree].ravel()
    missing_edges = np.flatnonzero(
        (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
    )
    missing_edges = missing_edges[np.argsort(targets[missing_edges], kind="stable")]
    sources = sources[missing_edges]
    targets = targets[missing_edges]
    pass_ids, slots = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), degree
    )
    max_degree = layer.shape[1]
    for pass_id in np.unique(pass_ids):
        in_pass = pass_ids == pass_id
        nodes, rows = np.unique(targets[in_pass], return_inverse=True)
        candidates = np.hstack(
            [layer[nodes], np.full((len(nodes), degree), -1, np.int32)]
        )
        candidates[rows, max_degree + slots[in_pass]] = sources[in_pass]
        candidates = np.sort(candidates, axis=1)[:, ::-1]
        layer[nodes] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] >= 0)
        for start in range(0, len(overflow_rows), _NODES_PER_BATCH):
            batch = overflow_rows[start : start + _NODES_PER_BATCH]
            layer[nodes[batch]] = _select_diverse_neighbours(
                vectors, nodes[batch], candidates[batch], max_degree
            )
