"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.llm.scratch import MaterializedDataFrame


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``vertex`` to ``root``, the smallest vertex in its component.

    The input is a two-column edge list. Large-star and small-star steps alternate (Kiveris et al.,
    2014) until every component is a star centred on its smallest vertex. In practice this converges
    in a logarithmic number of iterations. The edge count never grows, and no vertex's adjacency
    list is ever collected in one place.
    """
    current = MaterializedDataFrame(_orient_edges(edges))
    while not _has_converged(current.rows):
        for step in (_large_star, _small_star):
            previous = current
            current = MaterializedDataFrame(step(current.rows))
            previous.release()
    return current.rows


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").where(F.col("one") != F.col("other"))
    return non_loop_edges.select(
        F.greatest("one", "other").alias("vertex"),
        F.least("one", "other").alias("root"),
    ).distinct()


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("vertex").agg(F.min("root").alias("lowest"))
    # A computed join key forces a shuffle of this side, so Spark can split skewed partitions.
    return min_neighbours.select(F.col("vertex").bitwiseOR(0).alias(join_key), "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the smallest vertex in its neighbourhood."""
    joined = edges.join(_get_min_neighbours(edges, "root"), "root", "left")
    return _orient_edges(joined.select("vertex", F.coalesce("lowest", "root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(_get_min_neighbours(edges, "vertex"), "vertex")
    source = F.when(F.col("root") == F.col("lowest"), F.col("vertex")).otherwise(
        F.col("root")
    )
    return _orient_edges(joined.select(source, "lowest"))


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("vertex", "root")).alias("as_root", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.count("*").alias("edges"), F.min("as_root").alias("is_root")
    )
    return degrees.where((F.col("edges") > 1) & (F.col("is_root") == 0)).isEmpty()
