"""Tree model explainability: per-node row counts and residuals, and per-prediction feature contributions."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline, lit

from shelfcast.models.trees import (
    TreeArrays,
    TreeModel,
    feature_columns,
    feature_matrix,
)
from shelfcast.schema import LABEL, MODEL_FEATURES

NODE_TOTAL_COLUMNS = ("n_rows", "residuals", "leaves")


def _get_children(trees: TreeArrays) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's children and a mask that deduplicates children shared by multiple branches."""
    children = np.sort(trees.children, axis=1)
    return children, np.diff(children, axis=1, prepend=-1) > 0


def _compute_node_totals(model: TreeModel, labelled_df: DataFrame) -> np.ndarray:
    """Compute the row count, residual sum and leaf value sum for the rows that reach each node.

    Residuals are taken before the node's tree is applied. Each task pre-aggregates its partition, so the shuffled and
    collected data scales with model size. Rows are accumulated only at the leaves, then rolled up to internal nodes.
    """
    trees = model.trees

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(NODE_TOTAL_COLUMNS), len(trees.leaf)))
        for batch in batches:
            residuals = batch[LABEL].to_numpy(zero_copy_only=False) - trees.base_score
            for leaf_indices in trees.leaves(feature_matrix(batch.columns[1:])):
                np.add.at(totals[0], leaf_indices, 1.0)
                np.add.at(totals[1], leaf_indices, residuals)
                residuals -= trees.leaf.take(leaf_indices)
        totals[2] = totals[0] * trees.leaf
        visited_leaves = np.flatnonzero(totals[0])
        yield pa.record_batch(
            [visited_leaves, *totals[:, visited_leaves]],
            names=["place", *NODE_TOTAL_COLUMNS],
        )

    inputs = labelled_df.select(col(LABEL).cast("double"), *feature_columns())
    partials = inputs.mapInArrow(
        aggregate_partition,
        "place bigint, n_rows double, residuals double, leaves double",
    )
    node_indices, *sums = (
        column.to_numpy()
        for column in partials.groupBy("place")
        .sum(*NODE_TOTAL_COLUMNS)
        .toArrow()
        .columns
    )
    totals = np.zeros((len(NODE_TOTAL_COLUMNS), len(trees.leaf)))
    totals[:, node_indices] = sums
    children, is_distinct = _get_children(trees)
    for _ in range(trees.depths.max()):
        totals = totals[:, children].sum(axis=2, where=is_distinct)
    return totals


def node_audit(model: TreeModel, train_df: DataFrame) -> DataFrame:
    """Return each node with its training row count, mean residual and split gain (reduction in squared error)."""
    n_rows, residual_sums, _ = _compute_node_totals(model, train_df)
    means = residual_sums / np.maximum(n_rows, 1)
    children, is_distinct = _get_children(model.trees)
    gain = (
        is_distinct * n_rows[children] * (means[children] - means[:, None]) ** 2
    ).sum(axis=1)
    columns = dict(zip(model.nodes.type.names, model.nodes.flatten())) | {
        "base_score": np.full(len(gain), model.base_score),
        "n_rows": n_rows.astype(np.int64),
        "mean_residual": pa.array(means, mask=n_rows == 0),
        "gain": pa.array(gain, mask=model.trees.is_leaf),
    }
    return train_df.sparkSession.createDataFrame(pa.table(columns))


def _compute_node_values(model: TreeModel, train_df: DataFrame) -> np.ndarray:
    """Compute the mean leaf value of each node's training rows. Unvisited internal nodes average their two children."""
    trees = model.trees
    n_rows, _, leaf_sums = _compute_node_totals(model, train_df)
    node_values = np.where(trees.is_leaf, trees.leaf, leaf_sums / np.maximum(n_rows, 1))
    unvisited_nodes = np.flatnonzero(~trees.is_leaf & (n_rows == 0))
    for _ in range(trees.depths.max()):
        node_values[unvisited_nodes] = node_values[
            trees.children[unvisited_nodes, :2]
        ].mean(axis=1)
    return node_values


def feature_contributions(
    model: TreeModel,
    train_df: DataFrame,
    df: DataFrame,
    *passthrough_cols: str | Column
) -> DataFrame:
    """Return the ``contribution`` of each ``feature`` to each row's ``yhat``.

    Contributions are relative to ``expected_yhat``, the mean prediction on the training data. At each split on the
    decision path, the change in expected leaf value is attributed to the split feature.
    """
    trees = model.trees
    node_values = _compute_node_values(model, train_df)

    @arrow_udf("array<double>")
    def compute_contributions(*columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(columns[0]))
        contributions = np.zeros((len(row_indices), len(columns)))
        for path in trees.paths(feature_matrix(columns)):
            for parent, child in pairwise(path):
                contributions[row_indices, trees.slot[parent]] += (
                    node_values[child] - node_values[parent]
                )
        return pa.ListArray.from_arrays(
            np.arange(len(row_indices) + 1) * len(columns), contributions.ravel()
        )

    scored = df.select(
        *passthrough_cols,
        compute_contributions(*feature_columns()).alias("contribution"),
        model.predict().alias("yhat")
    )
    expected_yhat = lit(model.base_score + float(node_values[trees.roots].sum())).alias(
        "expected_yhat"
    )
    exploded_contributions = inline(
        arrays_zip(lit(MODEL_FEATURES).alias("feature"), "contribution")
    )
    return scored.select(
        *passthrough_cols, exploded_contributions, expected_yhat, "yhat"
    )
