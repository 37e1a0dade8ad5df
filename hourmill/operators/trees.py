"""Propagate root values through a forest of parent links using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.operators.joins import disable_broadcast
from hourmill.sources.folders import materialize

_JUMPS_PER_PASS = 3


def propagate_root_label(
    nodes: DataFrame, node_id: str, parent: str, label: str
) -> DataFrame:
    """Set each node's ``label`` to that of its root and add its ``depth`` below that root.

    Both are null for nodes in a cycle and for their descendants.

    Each node stores a pointer to an ancestor and the distance to it. Each pass follows the
    previous pass's pointers, quadrupling the distance covered, so a chain of 1,000 nodes takes
    five passes. A pass reads only the nodes that were unresolved before the previous pass, and
    no tree is ever collected into a single task.

    Args:
        nodes: One row per node. Other columns are passed through, so keep them narrow.
        node_id: The node id column.
        parent: The parent id column. Null for a root; otherwise the id of a row in ``nodes``.
        label: The column to propagate. Only its values at the roots are used.
    """
    initial_pointer = f"""struct({parent} AS target, {parent} IS NULL AS arrived, {label} AS label,
                       IF({parent} IS NULL, 0L, 1L) AS distance)"""
    pointers = materialize(nodes.withColumn("_up", F.expr(initial_pointer)))
    resolved = pointers.limit(0)
    previous_count = None
    unresolved_count = pointers.where("NOT _up.arrived").count()
    # Each pass resolves the nodes closest to a root, so no progress means only cycles remain.
    while unresolved_count not in (0, previous_count):
        resolved = resolved.union(pointers.where("_up.arrived"))
        pointers = materialize(_jump_pointers(pointers, node_id))
        previous_count = unresolved_count
        unresolved_count = pointers.where("NOT _up.arrived").count()
    output_columns = {
        label: F.expr("IF(_up.arrived, _up.label, NULL)"),
        "depth": F.expr("IF(_up.arrived, int(_up.distance), NULL)"),
    }
    return resolved.union(pointers).withColumns(output_columns).drop("_up")


def _jump_pointers(pointers: DataFrame, node_id: str) -> DataFrame:
    """Return the unresolved nodes with their pointers advanced by one pass.

    The final jump applies only to nodes that it resolves. Any node still unresolved therefore
    points to another row of the result, so the next pass needs no other input. Both sides of each
    join come directly from a shuffle, which lets AQE split partitions skewed by a hot ancestor.
    """
    pointer_lookup = disable_broadcast(
        pointers.selectExpr(f"{node_id} AS _key", "_up AS _next")
    )
    advanced_pointer = """struct(_next.target, _next.arrived, _next.label,
                      _up.distance + _next.distance AS distance)"""
    passthrough_columns = [column for column in pointers.columns if column != "_up"]
    active_nodes = pointers.where("NOT _up.arrived")
    for jump_condition in ["true"] * _JUMPS_PER_PASS + ["_next.arrived"]:
        # Resolved nodes join on their own id; otherwise the roots of large trees would be hot keys.
        joined = active_nodes.join(
            pointer_lookup, F.expr(f"_key = IF(_up.arrived, {node_id}, _up.target)")
        )
        pointer_expr = (
            f"IF(NOT _up.arrived AND {jump_condition}, {advanced_pointer}, _up) AS _up"
        )
        active_nodes = joined.selectExpr(*passthrough_columns, pointer_expr)
    return active_nodes
