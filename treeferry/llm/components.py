"""Connected components via iterative joins, checkpointing each iteration to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.llm.frames import with_join_hint, save_with_metrics
from treeferry.storage import SizedDataFrame, checkpoint_subsets


def find_connected_components(input_edges: DataFrame) -> SizedDataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    Input edges are (``high``, ``low``) pairs with high > low. Each node's parent is its smallest neighbour.
    An iteration moves each parent pointer to the grandparent and rewires every other edge to the parents
    of its endpoints (Liu and Tarjan, 2019), halving path lengths. A high-degree node only appears as an
    aggregated value or as the key of a join that Spark can split to handle skew.
    """
    edges = save_with_metrics(input_edges.select("high", "low").distinct())
    while True:
        parents = save_with_metrics(
            edges.compacted().groupBy("high").agg(F.min("low").alias("parent"))
        )
        hinted_parents = with_join_hint(parents)
        updated_edges = (
            edges.compacted()
            .join(hinted_parents, "high")
            .join(
                hinted_parents.selectExpr("high AS low", "parent AS above"),
                "low",
                "left",
            )
            .selectExpr(
                "if(low = parent, high, parent) AS one",
                "coalesce(above, low) AS other",
                "low <> parent OR above IS NOT NULL AS moved",
            )
            .where("one <> other")
            .groupBy(
                F.greatest("one", "other").alias("high"),
                F.least("one", "other").alias("low"),
            )
            .agg(F.bool_or("moved").alias("moved"))
        )
        subsets = checkpoint_subsets(
            updated_edges, as_table=True, edges="true", changed="moved"
        )
        edges = subsets["edges"].select("high", "low")
        if not subsets["changed"].rows:
            return edges.select("high AS node", "low AS root")
