"""Depth-first ordering of arbitrarily large reply trees, using list ranking on each tree's Euler tour."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.batches import Columns, map_groups
from shelfscan.operators.numbering import add_row_numbers
from shelfscan.sources.scratch import materialize

STEPS_PER_TASK = 2**17
_NO_STEP = -1
_STEP_SCHEMA = "step long, before long, entered long, left long"


def compute_depth_first_order(
    tree: DataFrame, steps_per_task: int = STEPS_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its zero-based preorder ``position`` and ``depth``, ordering siblings by node id.

    ``tree`` must be materialized, with contiguous node ids from 0 and a null ``parent`` for roots. The Euler tour
    enters node n at step 2n and exits it at step 2n + 1. Each step points to a predecessor (``before``) and counts
    the nodes entered and exited since that step. Pointer jumping accumulates these counts back to the root.
    """
    tour = _build_euler_tour(tree).withColumn(
        "block", F.expr(f"step div {steps_per_task}")
    )
    steps = materialize(
        map_groups(tour, "block", _jump_pointers_in_block, _STEP_SCHEMA)
    )
    while not (unresolved_steps := steps.filter(F.col("before") != _NO_STEP)).isEmpty():
        predecessors = steps.toDF("before", "earlier", "more_entered", "more_left")
        updated_steps = unresolved_steps.join(predecessors, "before").selectExpr(
            "step", "earlier", "entered + more_entered", "left + more_left"
        )
        steps = materialize(
            steps.filter(F.col("before") == _NO_STEP).union(updated_steps)
        )
    entry_steps = steps.filter("step % 2 = 0")
    return entry_steps.selectExpr(
        "step div 2 AS node", "entered - 1 AS position", "entered - left - 1 AS depth"
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build the tour's steps. Adjacent siblings are found by sorting, so a node may have any number of children."""
    replies = tree.select("node", "parent").filter("parent IS NOT NULL")
    ranked = add_row_numbers(replies, ["parent", "node"], "rank")
    prev_siblings = ranked.join(
        ranked.selectExpr("rank + 1 AS rank", "node AS elder", "parent"),
        ["rank", "parent"],
    )
    last_children = (
        replies.groupBy("parent").agg(F.max("node")).toDF("node", "youngest")
    )
    node_links = tree.join(prev_siblings.select("node", "elder"), "node", "left").join(
        last_children, "node", "left"
    )
    entry_expr = (
        f"2 * node AS step, coalesce(2 * elder + 1, 2 * parent, {_NO_STEP}) AS before"
    )
    exit_expr = "2 * node + 1 AS step, coalesce(2 * youngest + 1, 2 * node) AS before"
    return node_links.selectExpr(
        f"inline(array(struct({entry_expr}), struct({exit_expr})))"
    )


def _jump_pointers_in_block(block: pa.Table) -> Columns:
    """Run pointer jumping within a block of consecutive steps, which fully resolves all but a few trees."""
    block = block.sort_by("step")
    steps = block["step"].to_numpy()
    predecessors = block["before"].to_numpy().copy()
    n_entered, n_exited = 1 - steps % 2, steps % 2
    while (in_block := (predecessors >= steps[0]) & (predecessors <= steps[-1])).any():
        predecessor_indices = predecessors[in_block] - steps[0]
        n_entered[in_block] += n_entered[predecessor_indices]
        n_exited[in_block] += n_exited[predecessor_indices]
        predecessors[in_block] = predecessors[predecessor_indices]
    return steps, predecessors, n_entered, n_exited
