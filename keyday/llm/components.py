"""Connected components of a distributed edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyday.llm.tables import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of every node to the least node around it.

    The large star rewires the neighbours above a node, the small star those
    below it. The least neighbour is an aggregate with a map-side part and the
    join after it may be split by adaptive execution, so a hub with very many
    neighbours never has to fit one task.
    """
    a, b = F.col("a"), F.col("b")
    around = edges.unionByName(edges.select(b.alias("a"), a.alias("b"))) if large else edges
    least = around.groupBy("a").agg(F.least(F.min("b"), a).alias("least"))
    moved = around.where(b > a) if large else around
    linked = moved.join(least, "a").select(b.alias("a"), F.col("least").alias("b"))
    if not large:
        linked = linked.unionByName(least.select("a", F.col("least").alias("b")))
    return linked.where(a != b).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges``: two long columns a and b; direction, repeats, loops and nulls do
    not matter (an edge with a null end is no edge). Returns node and component,
    the least node that can be reached. Large and small stars alternate until
    the edge list stands still, which takes about log(n) passes; each pass is
    written to shared storage, so lineage stays short. Without edges the result
    has no rows.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(a.alias("node"), b.alias("component")).unionByName(
                edges.select(b.alias("node"), b.alias("component")).distinct())
        seen = state
        stars = _star(edges, large=True).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        edges = stored(_star(stars, large=False), "edges")
