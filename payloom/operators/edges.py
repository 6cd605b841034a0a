"""Helpers for undirected edge lists with the endpoint columns ``node`` and ``other``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.joins import salted_join
from payloom.operators.skew import HotKeys


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions. The first two columns are endpoints; the rest are kept."""
    src_col, dst_col, *extra_cols = edges.columns
    directions = [
        F.struct(F.col(node).alias("node"), F.col(other).alias("other"))
        for node, other in ((src_col, dst_col), (dst_col, src_col))
    ]
    return edges.select(F.inline(F.array(*directions)), *extra_cols)


def relabel_edges(edges: DataFrame, labels: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace both endpoints of each edge using the (node, label) pairs in ``labels``."""
    for endpoint in ("node", "other"):
        edges = salted_join(
            edges, labels.toDF(endpoint, "_label"), [endpoint], hot_left=hot_keys
        )
        edges = edges.withColumn(endpoint, F.col("_label")).drop("_label")
    return edges
