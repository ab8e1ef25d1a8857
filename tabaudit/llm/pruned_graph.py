"""Per-shard ANN search graph (Subramanya et al., "DiskANN", 2019), with batched construction and search.

Points are unit vectors and the metric is cosine distance, which is half the squared Euclidean distance.
``adjacency`` has one row of out-neighbours per node, padded with -1.
"""

import numpy as np

from tabaudit.llm.arrays import concat_ranges, run_starts

BATCH = 128
NODES_PER_EXPANSION = 4
ENTRY_POINTS = 8
UPDATES_PER_PASS = 3


def beam_search(
    points: np.ndarray, adjacency: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per query, the ``beam_width`` nearest visited nodes sorted by distance, and all expanded nodes."""
    rows = np.arange(len(queries))[:, None]
    beam = np.full((len(queries), beam_width), -1)
    distances = np.full((len(queries), beam_width), np.inf)
    pending = np.zeros(beam.shape, bool)
    # Track the edge that first reached each node. The extra column handles the -1 padding.
    visited_by = np.zeros((len(queries), len(points) + 1), np.int32)
    visited_by[:, -1] = -1
    medoid = np.argmax(points @ points.mean(axis=0))
    entry_points = np.append(
        np.linspace(0, len(points) - 1, ENTRY_POINTS, dtype=int), medoid
    )
    candidates = np.tile(entry_points, (len(queries), 1))
    history = []
    while True:
        query, edge = np.nonzero(visited_by[rows, candidates] == 0)
        node = candidates[query, edge]
        visited_by[query, node] = edge + 1
        query, edge, node = (
            values[visited_by[query, node] == edge + 1]
            for values in (query, edge, node)
        )
        new_distances = np.full(candidates.shape, np.inf)
        new_distances[query, edge] = 1 - np.einsum(
            "ij,ij->i", points.take(node, axis=0), queries.take(query, axis=0)
        )
        is_new = np.isfinite(new_distances)
        distances = np.hstack([distances, new_distances])
        top_k = np.argsort(distances, axis=1)[:, :beam_width]
        beam = np.hstack([beam, np.where(is_new, candidates, -1)])[rows, top_k]
        distances = distances[rows, top_k]
        pending = np.hstack([pending, is_new])[rows, top_k]
        if not pending.any():
            return beam, np.hstack(history)
        nearest = np.argsort(~pending, axis=1, kind="stable")[:, :NODES_PER_EXPANSION]
        expanded = np.where(pending[rows, nearest], beam[rows, nearest], -1)
        pending[rows, nearest] = False
        history.append(expanded)
        candidates = np.where(
            expanded[:, :, None] >= 0, adjacency[expanded], -1
        ).reshape(len(queries), -1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its row of candidates.

    Each step selects the nearest candidate and marks any candidate closer to it than to the node as occluded. Occluded
    candidates fill the remaining slots, unless a selected neighbour is closer to them by a factor of ``alpha``.
    """
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates, axis=1)
    is_valid = (
        (candidates >= 0)
        & (candidates != nodes[:, None])
        & (np.diff(candidates, prepend=-1) != 0)
    )
    vectors = points[candidates]
    distances = np.where(
        is_valid, 1 - np.einsum("icd,id->ic", vectors, points[nodes]), np.inf
    )
    pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)
    occluded = np.zeros(candidates.shape, bool)
    neighbours = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        # Cosine distance is at most 2, so adding 4 ranks occluded candidates last.
        selected = np.argmin(distances + 4 * occluded, axis=1)
        neighbours[:, slot] = np.where(
            np.isfinite(distances[rows, selected]), candidates[rows, selected], -1
        )
        distances_to_selected = pairwise_distances[rows, selected]
        occluded |= distances_to_selected < distances
        distances[alpha**2 * distances_to_selected < distances] = np.inf
        distances[rows, selected] = np.inf
    return neighbours


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Refine a random graph in two passes: search for each node, prune the candidates, and add reverse edges.

    One extra edge per node forms a ring, so every node stays reachable after pruning.
    """
    n_nodes = len(points)
    rng = np.random.default_rng(0)
    adjacency = rng.integers(n_nodes, size=(n_nodes, degree + 1))
    ring = rng.permutation(n_nodes)
    adjacency[ring, degree] = np.roll(ring, 1)

    def update_edges(nodes: np.ndarray, candidates: np.ndarray) -> None:
        adjacency[nodes, :degree] = robust_prune(
            points, nodes, np.hstack([adjacency[nodes], candidates]), degree, alpha
        )

    for _ in range(2):
        for subset in np.array_split(rng.permutation(n_nodes), UPDATES_PER_PASS):
            for nodes in split_batches(subset):
                update_edges(
                    nodes, beam_search(points, adjacency, points[nodes], beam_width)[1]
                )
            incoming = _incoming_links(adjacency[subset, :degree], subset, n_nodes)
            for nodes in split_batches(np.flatnonzero(incoming[:, 0] >= 0)):
                update_edges(nodes, incoming[nodes])
    return adjacency


def split_batches(items: np.ndarray) -> list[np.ndarray]:
    """Split the items into batches small enough to search or prune together."""
    return [items[start : start + BATCH] for start in range(0, len(items), BATCH)]


def _incoming_links(
    adjacency: np.ndarray, sources: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return each node's in-neighbours, capped at the degree, preferring sources that rank the node highest."""
    degree = adjacency.shape[1]
    targets = adjacency.T.ravel()
    order = np.argsort(targets, kind="stable")
    targets = targets[order]
    sources = np.tile(sources, degree)[order]
    starts = run_starts(targets)
    slots = concat_ranges(np.zeros_like(starts), np.diff(starts, append=len(targets)))
    is_valid = (targets >= 0) & (slots < degree)
    incoming = np.full((n_nodes, degree), -1)
    incoming[targets[is_valid], slots[is_valid]] = sources[is_valid]
    return incoming
