"""Connected components and shortest paths for graphs with high-degree nodes and long chains.

Members of a group are connected through the group rather than pairwise, so the edge count is linear in the
group size. Every iteration is materialized to shared storage, so losing an executor recomputes at most part
of one iteration.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.operators import task_graphs
from fibrescout.operators.grouping import union_by_name
from fibrescout.operators.joins import skew_join
from fibrescout.storage import materialize, drop_scratch_tables

# Maximum number of edges that a task holds in memory at a time.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of a two-column edge table with their ``component``; omitted nodes are their own label.

    In each iteration, tasks first contract their local edges into stars. Then every node merges into the node
    with the minimum hash priority among itself and its neighbours. Reseeding the hash removes a constant fraction
    of the nodes per iteration regardless of topology, so a chain takes a logarithmic number of iterations.
    """
    contract_partition = partial(task_graphs.to_stars, edges_at_once=EDGES_PER_TASK)
    edges = edges.toDF("node", "peer")
    merges, stale_tables = [], []
    for iteration in count():
        stars = materialize(
            edges.mapInArrow(contract_partition, edges.schema), "components"
        )
        drop_scratch_tables(*stale_tables)
        stale_tables = [stars]
        neighbours = stars.selectExpr(
            "stack(2, node, peer, true, peer, node, false) AS (node, peer, is_leaf)"
        )
        if _stars_are_disjoint(neighbours):
            break
        merges.append(
            materialize(_label_by_min_priority(neighbours, iteration), "components")
        )
        edges = (
            relabel(relabel(stars, "node", merges[-1]), "peer", merges[-1])
            .filter("node <> peer")
            .distinct()
        )

    labels = stars.toDF("node", "component")
    for merge in reversed(merges):
        labels = materialize(relabel(merge, "component", labels), "components")
        drop_scratch_tables(merge, *stale_tables)
        stale_tables = [labels]
    return labels


def _stars_are_disjoint(neighbours: DataFrame) -> bool:
    """Return whether every leaf has exactly one edge, meaning each star is an entire component."""
    leaf_flags = neighbours.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS shared")
    )
    return leaf_flags.filter("shared").isEmpty()


def _label_by_min_priority(neighbours: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``component`` to the node with the minimum hash priority among itself and its neighbours."""
    priorities = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("lot"), F.col(name).alias("id"))
        for name in ("node", "peer")
    )
    return neighbours.groupBy("node").agg(
        F.min(F.least(*priorities))["id"].alias("component")
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label from a (``node``, ``component``) table, if it has one."""
    joined = skew_join(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def with_components(links: DataFrame) -> DataFrame:
    """Add a ``component`` label, shared by all connected members, to materialized (``member``, ``group``) links."""
    group_roots = links.groupBy("group").agg(
        F.min("member").alias("anchor"), F.count("*").alias("members")
    )
    star_edges = skew_join(links, group_roots.filter("members > 1"), ["group"]).filter(
        "member <> anchor"
    )
    labels = connected_components(star_edges.select("member", "anchor").distinct())
    return relabel(links.withColumn("component", F.col("member")), "component", labels)


def nearest_origins(links: DataFrame) -> DataFrame:
    """Return each reachable ``member`` with its nearest ``origin`` and ``hops``; ties go to the smallest origin.

    ``links`` holds distinct (``member``, ``group``) pairs and ``origin``, which equals the member for source
    nodes of the search and is null otherwise. Members must be strings.

    The links are sorted by component and member, split into task-sized chunks and materialized once. Each task
    searches its chunk to convergence, regardless of path length. Iterations then exchange only the shortest paths
    to boundary nodes (those shared between chunks), and only chunks with an improved path are searched again.
    """
    edges = materialize(_build_chunked_edges(links), "paths")
    chunk_nodes = edges.selectExpr(
        "chunk", "explode(array(node, peer)) AS node"
    ).distinct()
    shared_nodes = chunk_nodes.groupBy("node").count().filter("count > 1")
    boundary = materialize(
        skew_join(chunk_nodes, shared_nodes.hint("merge"), ["node"], "left_semi"),
        "paths",
    )

    known_paths = edges.selectExpr("node", "0 AS steps", "origin").limit(0)
    active_chunks = (
        edges.filter("origin IS NOT NULL")
        .select("chunk")
        .intersect(boundary.select("chunk").distinct())
    )
    while not active_chunks.isEmpty():
        # Safe to broadcast: there is one row per chunk, or one per half a million links.
        active_edges, active_boundary = (
            df.join(F.broadcast(active_chunks), "chunk", "left_semi")
            for df in (edges, boundary)
        )
        new_paths = _search_chunks(active_edges, active_boundary, known_paths).filter(
            "on_border"
        )
        paths = union_by_name(
            [
                known_paths.withColumn("is_new", F.lit(False)),
                new_paths.withColumn("is_new", F.lit(True)),
            ]
        )
        shortest_paths = paths.groupBy("node").agg(
            F.min(F.struct("steps", "origin", "is_new")).alias("best")
        )
        stale_paths = known_paths
        known_paths = materialize(shortest_paths.select("node", "best.*"), "paths")
        drop_scratch_tables(stale_paths)
        active_chunks = (
            skew_join(boundary, known_paths.filter("is_new"), ["node"])
            .select("chunk")
            .distinct()
        )

    members = _search_chunks(edges, boundary, known_paths).filter("node LIKE 'm%'")
    return members.selectExpr(
        "substr(node, 2) AS member", "int(steps DIV 2) AS hops", "origin"
    ).distinct()


def _build_chunked_edges(links: DataFrame) -> DataFrame:
    """Convert links to chunked bipartite edges from member (``node``) to group (``peer``). A hop is two edges."""
    sort_cols = ["component", "member", "group"]
    return (
        with_components(links)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            f"monotonically_increasing_id() DIV {EDGES_PER_TASK} AS chunk",
            "concat('m', member) AS node",
            "concat('g', group) AS peer",
            "origin",
        )
    )


def _search_chunks(
    edges: DataFrame, boundary: DataFrame, known_paths: DataFrame
) -> DataFrame:
    """Find the shortest paths within each chunk, starting from its origins and the known paths to its boundary."""
    boundary_paths = skew_join(
        boundary, known_paths.select("node", "steps", "origin"), ["node"], "left"
    )
    boundary_paths = boundary_paths.select(
        *(F.col(name).alias(name) for name in boundary_paths.columns)
    )
    chunks = edges.groupBy("chunk").cogroup(boundary_paths.groupBy("chunk"))
    return chunks.applyInArrow(
        task_graphs.best_routes,
        "node string, steps int, origin string, on_border boolean",
    )
