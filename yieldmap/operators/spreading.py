"""Value propagation over an undirected graph using multi-source breadth-first search."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, inline, lit

from yieldmap.workspace import materialise

_CHECKPOINT_INTERVAL_HOPS = 8


def propagate_values(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and ``value`` for every node reachable from ``seeds``.

    ``seeds`` has ``node`` and ``value``; ``edges`` lists each undirected edge once, as ``a`` and ``b``.
    A node ``hops`` edges from the nearest seed gets the mean value of its neighbours that are one hop
    closer. Every few hops, older layers are checkpointed into one table and their incoming edges are
    pruned, so the work per iteration shrinks and the query plan stays small at any search depth.
    """
    layers = [materialise(seeds.select("node", lit(0).alias("hops"), "value"))]
    directed_edges = edges.select(
        inline(
            expr(
                "array(struct(a AS source, b AS node), struct(b AS source, a AS node))"
            )
        )
    )
    remaining_edges = materialise(directed_edges.join(layers[0], "node", "left_anti"))
    checkpointed = []
    for hops in count(1):
        frontier = layers[-1].select(col("node").alias("source"), "value")
        # Any visited neighbour of the frontier is in one of the last two layers.
        visited = reduce(DataFrame.unionByName, layers[-2:])
        reached = remaining_edges.join(frontier, "source").join(
            visited, "node", "left_anti"
        )
        layer = materialise(
            reached.groupBy("node").agg(
                lit(hops).alias("hops"), avg("value").alias("value")
            )
        )
        if layer.isEmpty():
            break
        layers.append(layer)
        if hops % _CHECKPOINT_INTERVAL_HOPS == 0:
            checkpointed = [
                materialise(reduce(DataFrame.unionByName, checkpointed + layers[:-2]))
            ]
            layers = layers[-2:]
            remaining_edges = materialise(
                remaining_edges.join(checkpointed[0], "node", "left_anti")
            )
    return reduce(DataFrame.unionByName, checkpointed + layers)
