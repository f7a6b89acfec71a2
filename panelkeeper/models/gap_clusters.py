"""Cluster stocks by per-source gap rate to separate healthy, often suspended and renamed ones."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, count_if, lit

from panelkeeper.operators.masks import CellSets
from panelkeeper.operators.universe import Universe
from panelkeeper.session import checkpoint


def build_gap_profiles(
    deliveries: DataFrame, universe: Universe, sources: Sequence[str]
) -> DataFrame:
    """Compute ``<source>_gap`` per A-share: the fraction of expected cells missing from a source."""
    delivered = CellSets.of(
        universe, deliveries, {f"from_{s}": f"source = '{s}'" for s in sources}
    )
    missing_exprs = {source: f"listed & ~from_{source}" for source in sources}
    # At most one row per A-share, so this is small enough to broadcast.
    missing_counts = (
        delivered.cells(" | ".join(missing_exprs.values()), **missing_exprs)
        .groupBy("symbol")
        .agg(*(count_if(source).alias(source) for source in sources))
    )
    gap_exprs = (
        f"coalesce({source}, 0) / expected AS {source}_gap" for source in sources
    )
    counts = universe.symbol_counts().join(broadcast(missing_counts), "symbol", "left")
    return counts.selectExpr("symbol", *gap_exprs)


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add each profile's k-means ``cluster``. Gap rates have the same unit, so none is scaled."""
    gap_columns = [name for name in profiles.columns if name != "symbol"]
    featurized = checkpoint(profiles).withColumn(
        "features", array_to_vector(array(*gap_columns))
    )
    if featurized.isEmpty():
        return featurized.drop("features").withColumn("cluster", lit(0))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster").fit(featurized)
    return model.transform(featurized).drop("features")
