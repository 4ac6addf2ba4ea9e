"""Connected components by hooking and pointer jumping. Every step is salted to handle skew from high-degree nodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from quern.operators.skew import compute_salt, salted_left_join
from quern.workspace import materialize


def _hook_parents(edges_df: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and reattach each of its other parents to a smaller one."""
    salt = compute_salt(edges_df, "parent")
    is_extra_parent = col("parent") > col("lowest")
    return (
        edges_df.withColumn(
            "lowest", F.min("parent").over(Window.partitionBy("node", salt))
        )
        .withColumn(
            "lowest",
            F.min("lowest").over(
                Window.partitionBy("node", when(is_extra_parent, salt))
            ),
        )
        .select(
            when(is_extra_parent, col("parent")).otherwise(col("node")).alias("node"),
            col("lowest").alias("parent"),
            is_extra_parent.alias("moved"),
        )
    )


def _jump_pointers(edges_df: DataFrame) -> DataFrame:
    """Replace each node's parent with its grandparent, if it has one."""
    grandparents_df = edges_df.where(~col("moved")).select(
        col("node").alias("parent"), col("parent").alias("above")
    )
    return salted_left_join(
        edges_df, grandparents_df, "parent", spread_by="node"
    ).select(
        "node",
        coalesce("above", "parent").alias("parent"),
        (col("moved") | isnotnull("above")).alias("moved"),
    )


def find_component_roots(pairs_df: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the minimum node in its component.

    ``pairs_df`` holds the edge endpoints in ``a`` and ``b``. Each iteration halves path lengths, never
    increases the edge count, and ends with a reliable checkpoint.
    """
    edges_df = pairs_df.where(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    while True:
        edges_df = materialize(
            _jump_pointers(
                materialize(_hook_parents(edges_df.select("node", "parent").distinct()))
            )
        )
        if edges_df.where("moved").isEmpty():
            return edges_df.select("node", col("parent").alias("root"))
