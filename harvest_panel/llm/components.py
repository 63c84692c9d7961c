"""Connected components of a link table, found by repeated joins over the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvest_panel.llm.tables import stored


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every linked node; the label is the smallest node it is connected with.

    ``links`` has a and b. Each node first hands its links to its smallest
    neighbour, until every node but the smallest of a component points to one
    smaller node. The pointers are then followed in steps of doubling length.
    """
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node > `to`")
    tree = stored(ends.distinct(), "links")
    while not tree.groupBy("node").count().where("count > 1").isEmpty():
        lowest = F.min("to").over(Window.partitionBy("node"))
        handed = tree.withColumn("low", lowest).select(
            F.explode(F.array(F.struct("node", F.col("low").alias("to")), F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("l")
        )
        tree = stored(handed.select("l.*").where("node > `to`").distinct(), "links")
    while True:
        beyond = tree.select(F.col("node").alias("via"), F.col("to").alias("far"))
        jumped = stored(tree.join(beyond, F.col("to") == F.col("via"), "left").select("node", "to", "far"), "links")
        tree = jumped.select("node", F.coalesce("far", "to").alias("to"))
        if jumped.where("far is not null").isEmpty():
            return tree.select("node", F.col("to").alias("label"))
