"""Depth-first (pre-order) traversal of reply trees: each message is followed by its replies, recursively.

Trees of bounded size are traversed locally as a single array. Larger trees use pointer jumping, so the number of
passes is logarithmic in the tree size and no task has to hold an entire tree.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    max_by,
    nullif,
    shiftright,
    struct,
)

from shelfcast.operators.frames import join_lookup
from shelfcast.sources.staging import stage

STEP_SQL_TYPE = "struct<step:bigint,back:bigint,entries:bigint,exits:bigint>"

# A message is keyed by its conversation (wrapped for null-safe joins) and an even-valued hash of its content.
# The hash is also the id of its entry step, and hash + 1 is its exit step. Root messages have TOP as their parent.
MESSAGE_KEY = ["scope", "id"]
TOP = 1

# Replies to the same message are sorted in buckets of 2 ** 12 turns, one task per bucket.
STRETCH_BITS = 12


def traverse_local(parents: Sequence[int | None]) -> list[tuple[int, int]]:
    """Return each message's (position, depth) from its parent index (None for roots). Parents must precede replies."""
    subtree_sizes = [1] * len(parents)
    for index, parent in reversed(list(enumerate(parents))):
        if parent is not None:
            subtree_sizes[parent] += subtree_sizes[index]
    next_slot: dict[int | None, tuple[int, int]] = {None: (0, 0)}
    traversal = []
    for index, parent in enumerate(parents):
        position, depth = next_slot[parent]
        next_slot[parent], next_slot[index] = (
            position + subtree_sizes[index],
            depth,
        ), (position + 1, depth + 1)
        traversal.append((position, depth))
    return traversal


def _with_previous_sibling(tree: DataFrame) -> DataFrame:
    """Add an ``elder`` column with the id of each message's previous sibling."""
    bucket_keys = ["scope", "above", "stretch"]
    tree = tree.withColumn("stretch", shiftright("place.rank", STRETCH_BITS))
    buckets = tree.groupBy(*bucket_keys).agg(F.max("place").alias("last"))
    prev_bucket_last_id = (
        lag("last.id")
        .over(Window.partitionBy("scope", "above").orderBy("stretch"))
        .alias("carried")
    )
    tree = tree.join(buckets.select(*bucket_keys, prev_bucket_last_id), bucket_keys)
    prev_id = lag("id").over(Window.partitionBy(*bucket_keys).orderBy("place"))
    return tree.withColumn("elder", coalesce(prev_id, "carried"))


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build an Euler tour with an entry and an exit step per message, each pointing to its predecessor."""
    last_replies = tree.groupBy("scope", col("above").alias("id")).agg(
        max_by("id", "place").alias("last_reply")
    )
    step_counts = tree.groupBy("scope").agg((2 * count("*")).alias("n_steps"))
    tree = join_lookup(
        _with_previous_sibling(tree).join(last_replies, MESSAGE_KEY, "left"),
        step_counts,
        ["scope"],
    )
    entry = struct(
        "id", coalesce(col("elder") + 1, nullif("above", lit(TOP))), lit(1), lit(0)
    )
    exit_ = struct(col("id") + 1, coalesce(col("last_reply") + 1, "id"), lit(0), lit(1))
    return tree.select(
        "scope",
        "n_steps",
        inline(array(entry.cast(STEP_SQL_TYPE), exit_.cast(STEP_SQL_TYPE))),
    )


def _rank_euler_tour(steps: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` from the cumulative entry and exit counts at its entry step.

    Each step points to an earlier step and counts the entries and exits in between. Every pass doubles the jump
    distance, and a conversation is excluded from later passes once that distance covers its whole tour.
    """
    steps, completed, jump_distance = stage(steps, "reply-walk"), [], 1
    max_steps = steps.agg(F.max("n_steps")).first()[0] or 0
    while jump_distance < max_steps:
        completed.append(steps.filter(col("n_steps") <= jump_distance))
        current, predecessors = (
            steps.filter(col("n_steps") > jump_distance).alias(name)
            for name in ("near", "far")
        )
        joined = current.join(
            predecessors,
            expr("near.scope = far.scope AND near.back = far.step"),
            "left",
        )
        sums = (
            expr(f"near.{column} + coalesce(far.{column}, 0) AS {column}")
            for column in ("entries", "exits")
        )
        steps = stage(
            joined.select("near.scope", "near.n_steps", "near.step", "far.back", *sums),
            "reply-walk",
        )
        jump_distance *= 2
    entry_steps = reduce(DataFrame.union, completed, steps).filter(col("step") % 2 == 0)
    return entry_steps.selectExpr(
        "scope", "step AS id", "entries - 1 AS position", "entries - exits - 1 AS depth"
    )


def traverse_distributed(tree: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and ``depth``.

    ``tree`` must be a materialised DataFrame with the sort key in ``place`` and the parent id in ``above``.
    """
    return _rank_euler_tour(_build_euler_tour(tree))
