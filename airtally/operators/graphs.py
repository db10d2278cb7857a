"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized to truncate the query plan and let the job survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, posexplode

from airtally.operators.joins import lookup
from airtally.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, the smallest node in that component.

    Nodes may be of any orderable type. Nodes without an edge to another node are omitted. Edges are repeatedly
    redirected to smaller nodes until every component is a star (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The edge count never grows, and neighbours are aggregated without adjacency lists.
    """
    links_df = materialize(
        edges_df.filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while not _is_star_forest(links_df):
        links_df = materialize(_small_star(_large_star(links_df)))
    members_df = links_df.selectExpr("node", "parent AS component")
    return members_df.union(
        links_df.selectExpr("parent AS node", "parent AS component").distinct()
    )


def resolve_chains(links_df: DataFrame) -> DataFrame:
    """Resolve each `node` of the links (`node`, `successor`) to its terminal node `last` and the number of `hops`.

    Each node has one outgoing link, and a chain ends at a successor that has none. Both results are null if the
    chain enters a cycle. Pointer jumping doubles the distance covered on every iteration; once an iteration
    resolves no new nodes, all remaining nodes lead into cycles.
    """
    paths_df = materialize(
        links_df.selectExpr(
            "node", "successor AS reached", "1L AS hops", "false AS ended"
        )
    )
    previous_count = None
    unresolved_count = paths_df.count()
    while unresolved_count not in (0, previous_count):
        next_paths_df = paths_df.selectExpr(
            "node AS reached", "struct(reached, hops, ended) AS onward"
        )
        paths_df = materialize(
            lookup(paths_df, next_paths_df, ["reached"]).selectExpr(
                "node",
                "coalesce(onward.reached, reached) AS reached",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
        )
        previous_count = unresolved_count
        unresolved_count = paths_df.filter("NOT ended").count()
    return paths_df.selectExpr(
        "node", "IF(ended, reached, NULL) AS last", "IF(ended, hops, NULL) AS hops"
    )


def _get_min_parents(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Run the large-star step: redirect every link to its parent's smallest parent."""
    min_df = _get_min_parents(links_df).withColumnRenamed("node", "parent")
    return materialize(
        lookup(links_df, min_df, ["parent"]).selectExpr(
            "node", "coalesce(least, parent) AS parent"
        )
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Run the small-star step: link a node's other parents to its smallest parent."""
    joined_df = lookup(links_df, _get_min_parents(links_df), ["node"], "inner")
    return joined_df.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints_df = links_df.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    flagged_df = endpoints_df.groupBy("end").agg(
        expr("max(is_child) = 1 AND count(*) > 1 AS tangled")
    )
    return flagged_df.filter("tangled").isEmpty()
