"""Graph algorithms that run within one task on the aggregated edges of a party graph.

Each function takes an edge list with columns ``party_a``, ``party_b`` and ``weight``. Any other
columns are grouping keys that identify the graph and are passed through to the output.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAMPING_FACTOR = 0.85


def page_rank(links: pa.Table) -> pa.Table:
    """Compute weighted PageRank by solving the linear system directly instead of iterating."""
    parties, weights = _build_adjacency_matrix(links)
    num_parties = len(parties)
    strength = weights.sum(axis=0)
    transition_matrix = np.where(
        strength > 0, weights / np.maximum(strength, 1), 1 / num_parties
    )
    teleport = np.full(num_parties, (1 - DAMPING_FACTOR) / num_parties)
    scores = np.linalg.solve(
        np.eye(num_parties) - DAMPING_FACTOR * transition_matrix, teleport
    )
    return _build_party_table(
        links, party=parties, partners=(weights > 0).sum(axis=0), centrality=scores
    )


def divide_into_blocs(links: pa.Table) -> pa.Table:
    """Detect communities by greedily moving parties or merging blocs while modularity improves."""
    parties, weights = _build_adjacency_matrix(links)
    strength = weights.sum(axis=0)
    total_weight = weights.sum()
    modularity_matrix = (
        weights - np.outer(strength, strength) / total_weight
    ) / total_weight
    party_indices = np.arange(len(parties))
    labels = party_indices.copy()
    while True:
        membership = np.eye(len(parties))[labels]
        affinity = (
            modularity_matrix - np.diag(np.diag(modularity_matrix))
        ) @ membership
        move_gain = affinity - affinity[party_indices, labels][:, None]
        merge_gain = np.triu(membership.T @ affinity, 1)
        if max(move_gain.max(), merge_gain.max()) < 1e-12:
            break
        if move_gain.max() >= merge_gain.max():
            party, target = np.unravel_index(move_gain.argmax(), move_gain.shape)
            labels[party] = target
        else:
            merge_target, merge_source = np.unravel_index(
                merge_gain.argmax(), merge_gain.shape
            )
            labels[labels == merge_source] = merge_target
    same_bloc = labels[:, None] == labels
    return _build_party_table(
        links,
        party=parties,
        strength=strength.astype(np.int64),
        bloc=parties[same_bloc.argmax(axis=1)],
        modularity=np.full(len(parties), max(0.0, modularity_matrix[same_bloc].sum())),
    )


def _build_adjacency_matrix(links: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted parties and symmetric weight matrix. Self-loops add a node but no weight."""
    endpoints = np.concatenate(
        [links["party_a"].to_numpy(), links["party_b"].to_numpy()]
    )
    parties, indices = np.unique(endpoints, return_inverse=True)
    weights = np.zeros((len(parties), len(parties)))
    weights[tuple(indices.reshape(2, -1))] = links["weight"].to_numpy()
    np.fill_diagonal(weights, 0)
    return parties, weights + weights.T


def _build_party_table(links: pa.Table, **columns: np.ndarray) -> pa.Table:
    key_columns = links.drop_columns(["party_a", "party_b", "weight"]).column_names
    num_rows = len(columns["party"])
    return pa.table(
        {name: pa.repeat(links[name][0], num_rows) for name in key_columns} | columns
    )
