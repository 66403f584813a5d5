"""In-memory graph algorithms that run within a single task on a bounded number of edges."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_stars(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Contract buffered edges into stars, preserving connectivity: each node links to its smallest reachable node."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= edges_at_once:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find: attach each edge's larger root to its smaller root and compress paths until convergence."""
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    endpoints = np.array(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(root[leaves])], schema=edges.schema
    )


def best_routes(edges: pa.Table, gates: pa.Table) -> pa.Table:
    """Find the minimum ``steps`` to each reachable ``node``, breaking ties by the smallest ``origin``.

    The search starts from nodes whose edges have an origin, and from boundary nodes (``gates``) with a known path.
    """
    nodes = pc.unique(pa.chunked_array([*edges["node"].chunks, *edges["peer"].chunks]))
    sources = edges.filter(edges["origin"].is_valid())
    incoming = gates.filter(gates["origin"].is_valid())
    origins = pc.unique(
        pa.chunked_array(
            [*sources["origin"].chunks, *incoming["origin"].chunks], nodes.type
        )
    ).sort()

    def to_indices(values: pa.ChunkedArray, value_set: pa.Array = nodes) -> np.ndarray:
        return pc.index_in(values, value_set).to_numpy().astype(np.int64)

    # Pack each path cost into one integer: step count in the high bits, origin rank in the low bits.
    step_cost, unreached = np.int64(2**32), 2**62
    costs = np.full(len(nodes), unreached)
    costs[to_indices(incoming["node"])] = incoming[
        "steps"
    ].to_numpy() * step_cost + to_indices(incoming["origin"], origins)
    costs[to_indices(sources["node"])] = to_indices(sources["origin"], origins)

    src = np.concatenate([to_indices(edges["node"]), to_indices(edges["peer"])])
    dst = np.roll(src, edges.num_rows)[np.argsort(src)]
    degrees = np.bincount(src)
    offsets = degrees.cumsum() - degrees
    frontier = np.flatnonzero(costs < unreached)
    while len(frontier):
        fanout = degrees[frontier]
        targets = dst[
            np.arange(fanout.sum())
            + np.repeat(offsets[frontier] - (fanout.cumsum() - fanout), fanout)
        ]
        candidate_costs = np.repeat(costs[frontier] + step_cost, fanout)
        frontier = np.unique(targets[candidate_costs < costs[targets]])
        np.minimum.at(costs, targets, candidate_costs)

    reached = np.flatnonzero(costs < unreached)
    steps, ranks = np.divmod(costs[reached], step_cost)
    on_boundary = np.isin(reached, to_indices(gates["node"]))
    columns = [
        nodes.take(reached),
        steps.astype(np.int32),
        origins.take(ranks),
        on_boundary,
    ]
    return pa.table(columns, ["node", "steps", "origin", "on_border"])
