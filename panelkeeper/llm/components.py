"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, nullif

from panelkeeper.llm.tables import lookup, stored
from panelkeeper.sources.scratch import staged


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to ``class_id``, the minimum ID in its component, omitting the roots.

    ``pairs`` is an edge list with two ID columns. The number of iterations is logarithmic in the
    component size, and no step collects all of a node's neighbours in a single task.
    """
    high = greatest(*pairs.columns).alias("high")
    low = least(*pairs.columns).alias("low")
    edges = pairs.select(high, low).filter(col("high") != col("low"))
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(pairs.sparkSession, df))

        while True:
            edges = materialize(edges.distinct())
            high_to_low = edges.toDF("node", "neighbour")
            low_to_high = edges.select("low", "high").toDF("node", "neighbour")
            min_neighbours = materialize(
                _find_min_neighbours(high_to_low.union(low_to_high))
            )
            if min_neighbours.filter(
                (col("least") < col("node")) & (col("uses") > 1)
            ).isEmpty():
                return stored(edges.toDF("doc_id", "class_id"))
            # Large-star: connect each node's larger neighbours to its minimum neighbour.
            large_star = lookup(
                low_to_high, min_neighbours, "node", "neighbour"
            ).select("neighbour", "least")
            large_star = large_star.toDF("node", "neighbour")
            # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
            joined = lookup(
                large_star,
                materialize(_find_min_neighbours(large_star)),
                "node",
                "neighbour",
            )
            high = coalesce(nullif("neighbour", "least"), "node")
            edges = joined.select(high.alias("high"), col("least").alias("low"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum ID among each node and its neighbours, along with the node's degree."""
    min_id = least("node", F.min("neighbour")).alias("least")
    return edges.groupBy("node").agg(min_id, count("*").alias("uses"))
