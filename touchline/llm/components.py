"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from touchline.llm.frames import Workspace
from touchline.operators.shaping import look_up


def connected_components(pairs_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's smallest ID, the ``root``.

    Roots get no row of their own. The iteration count is logarithmic in the component size, and
    the edge count never grows. Neighbours are only aggregated with a minimum, so nodes can have
    any degree.
    """
    id_columns = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    edges_df = workspace.save(edges_df.filter("node > root"))
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        edges_df = workspace.save(_small_star(_large_star(edges_df)))
        workspace.release(previous_df)
    return edges_df


def with_component_id(
    df: DataFrame, components_df: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Add the component ID for ``id_column``, defaulting to the ID itself if it has no smaller root."""
    roots_df = components_df.select(
        col("node").alias(id_column), col("root").alias(output_column)
    )
    return look_up(df, roots_df, [id_column], "left").withColumn(
        output_column, coalesce(output_column, id_column)
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = with_component_id(
        edges_df, _get_min_neighbours(edges_df), "root", "least"
    )
    return joined_df.select("node", col("least").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = with_component_id(
        edges_df, _get_min_neighbours(edges_df), "node", "least"
    )
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select("node", lit(True).alias("hangs"))
    endpoints_df = endpoints_df.union(edges_df.select("root", lit(False)))
    has_extra_edges = (bool_or("hangs") & (count("*") > 1)).alias("tangled")
    return (
        endpoints_df.groupBy("node").agg(has_extra_edges).filter("tangled").count() == 0
    )
