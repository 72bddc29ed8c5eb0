"""Boosted-tree models, stored as one table row each and scored with Arrow UDFs.

Trees are traversed with NumPy over Arrow batches. An equivalent SQL expression is already about ten times slower for
60 shallow trees, and a full model has two hundred times as many nodes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    sqrt,
    try_divide,
    zeroifnull,
)

from shelfcast.schema import LABEL, MODEL_FEATURES, MODELS_SCHEMA
from shelfcast.sources import files
from shelfcast.sources.sinks import overwrite_parquet
from shelfcast.sources.tables import read_parquet, create_summary_frame

# Models are sent to every executor. Their size depends on tree count and depth, not data volume. This limit, at
# 48 bytes per node, is over thirty times the size of a model with 600 trees of depth 8.
MAX_NODES = 10_000_000

BRANCHES = ("if_less", "if_not_less", "if_null")

# Up to this depth, a tree's leaf positions fit in one byte and evaluating every split is faster than path traversal.
SHALLOW_DEPTH = 5


class ModelNotFoundError(LookupError):
    """Raised when a required model does not exist."""


class TreeArrays:
    """The nodes of all trees as flat arrays. Leaves point to themselves so traversal can be vectorized across rows."""

    def __init__(self, base_score: float, nodes: pa.StructArray):
        def read_field(name: str, dtype: type) -> np.ndarray:
            return nodes.field(name).fill_null(0).to_numpy().astype(dtype)

        tree_ids = read_field("tree", np.int64)
        node_ids = read_field("node", np.int64)
        is_leaf = nodes.field("feature").is_null().to_numpy(zero_copy_only=False)
        node_keys = (tree_ids << 32) + node_ids
        order = np.argsort(node_keys)
        child_ids = np.stack(
            [
                np.where(is_leaf, node_ids, read_field(branch, np.int64))
                for branch in BRANCHES
            ],
            axis=1,
        )

        self.base_score = base_score
        self.is_leaf = is_leaf
        self.children = order[
            np.searchsorted(
                node_keys, (tree_ids[:, None] << 32) + child_ids, sorter=order
            )
        ]
        self.slot = np.array(
            [
                MODEL_FEATURES.index(name) if name else 0
                for name in nodes.field("feature").to_pylist()
            ]
        )
        self.threshold = read_field("threshold", np.float64)
        self.leaf = read_field("leaf", np.float64)
        self.roots = order[node_ids[order] == 0]

        self.depths = np.zeros(len(self.roots), dtype=int)
        level = self.roots
        while len(level := level[~is_leaf[level]]):
            self.depths += np.isin(tree_ids[self.roots], tree_ids[level])
            level = np.unique(self.children[level])

    def paths(self, features: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield each tree's decision paths: the node index of every sample (matrix column) per depth, root first."""
        n_rows = features.shape[1]
        flat_features = features.ravel()
        sample_indices = np.arange(n_rows)
        children = self.children.ravel()
        feature_offsets = self.slot * n_rows
        for node, depth in zip(self.roots, self.depths):
            path = [np.broadcast_to(node, n_rows)]
            for _ in range(depth):
                value = flat_features.take(feature_offsets.take(node) + sample_indices)
                branch = (value >= self.threshold.take(node)).view(
                    np.int8
                ) + 2 * np.isnan(value).view(np.int8)
                path.append(node := children.take(node * len(BRANCHES) + branch))
            yield path

    def leaves(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the index of the leaf node reached by every sample (matrix column)."""
        if self.depths.max() > SHALLOW_DEPTH:
            yield from (path[-1] for path in self.paths(features))
            return
        for root in self.roots.tolist():
            leaves = []
            positions = self._leaf_numbers(root, features, leaves)
            yield np.take(leaves, np.broadcast_to(positions, features.shape[1]))

    def _leaf_numbers(
        self, node: int, features: np.ndarray, leaves: list[int]
    ) -> np.ndarray:
        """Append the leaves under ``node`` to ``leaves`` and return the position of each sample's leaf in that list."""
        if self.is_leaf[node]:
            leaves.append(node)
            return np.array([len(leaves) - 1], np.uint8)
        left, right, missing = children = self.children[node].tolist()
        by_child = {
            child: self._leaf_numbers(child, features, leaves)
            for child in set(children)
        }
        values = features[self.slot[node]]
        positions = by_child[left] + (values >= self.threshold[node]).view(np.uint8) * (
            by_child[right] - by_child[left]
        )
        if missing != left:
            positions += np.isnan(values).view(np.uint8) * (
                by_child[missing] - by_child[left]
            )
        return positions

    def staged_predictions(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative prediction after each tree."""
        prediction = np.full(features.shape[1], self.base_score)
        for path in self.paths(features):
            prediction += self.leaf.take(path[-1])
            yield prediction

    def predict(self, features: np.ndarray) -> np.ndarray:
        *_, prediction = self.staged_predictions(features)
        return prediction


def feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into an ``(n_features, n_samples)`` matrix, with nulls as NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def feature_columns(**overrides: Column) -> list[Column]:
    """Return the model's feature columns cast to double, applying any overrides by name."""
    return [overrides.get(name, col(name)).cast("double") for name in MODEL_FEATURES]


@dataclass(frozen=True)
class TreeModel:
    """One row of a model table. A prediction is ``base_score`` plus one leaf value from each tree."""

    model_id: int
    display_name: str
    model_version: int | None
    is_default: bool
    created_at: datetime
    params: str
    base_score: float
    nodes: pa.StructArray = field(repr=False)

    @cached_property
    def trees(self) -> TreeArrays:
        return TreeArrays(self.base_score, self.nodes)

    @property
    def n_trees(self) -> int:
        return len(self.trees.roots)

    def predict(self, **overrides: Column) -> Column:
        """Return the prediction column, applying any feature overrides. Nulls follow the ``if_null`` branch."""
        trees = self.trees

        @arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(trees.predict(feature_matrix(columns)))

        return predict(*feature_columns(**overrides))

    def predict_each(self, vectors: Column, fill_value: float) -> Column:
        """Score an array of feature vectors in order, replacing null features with ``fill_value``."""
        trees = self.trees

        @arrow_udf("array<double>")
        def predict_each(batch: pa.Array) -> pa.Array:
            features = (
                batch.flatten()
                .flatten()
                .fill_null(fill_value)
                .to_numpy()
                .reshape(-1, len(MODEL_FEATURES))
            )
            end_offsets = np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets),
                trees.predict(features.T),
                mask=batch.is_null(),
            )

        return predict_each(vectors)

    def loss_curve(self, split_df: DataFrame) -> DataFrame:
        """Return the row count and RMSE of the ``train`` and ``holdout`` splits after each boosting round.

        Each task pre-aggregates its squared errors, which avoids emitting a row per input row and tree.
        """
        trees, n_trees = self.trees, self.n_trees

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(2, dtype=np.int64)
            loss = np.zeros((n_trees, 2))
            for batch in batches:
                split = batch["split"].to_numpy()
                label = batch[LABEL].to_numpy(zero_copy_only=False)
                counts += np.bincount(split, minlength=2)
                for tree, prediction in enumerate(
                    trees.staged_predictions(feature_matrix(batch.columns[2:]))
                ):
                    loss[tree] += np.bincount(
                        split, (prediction - label) ** 2, minlength=2
                    )
            yield pa.record_batch(
                {
                    "n_trees": np.arange(1, n_trees + 1, dtype=np.int32),
                    "rows": [counts] * n_trees,
                    "loss": list(loss),
                }
            )

        in_holdout = (col("split") == "holdout").cast("int").alias("split")
        inputs = split_df.select(
            in_holdout, col(LABEL).cast("double"), *feature_columns()
        )
        partials = inputs.mapInArrow(
            aggregate_partition, "n_trees int, rows array<bigint>, loss array<double>"
        )
        all_rounds = split_df.sparkSession.range(1, n_trees + 1).select(
            col("id").cast("int").alias("n_trees")
        )
        counts, loss = (
            [F.sum(col(name)[split_index]) for split_index in (0, 1)]
            for name in ("rows", "loss")
        )
        by_round = partials.unionByName(all_rounds, allowMissingColumns=True).groupBy(
            "n_trees"
        )
        return by_round.agg(
            zeroifnull(counts[0]).alias("train_rows"),
            zeroifnull(counts[1]).alias("holdout_rows"),
            sqrt(try_divide(loss[0], counts[0])).alias("train_rmse"),
            sqrt(try_divide(loss[1], counts[1])).alias("holdout_rmse"),
        )


def collect_models(models: DataFrame, max_nodes: int = MAX_NODES) -> list[TreeModel]:
    """Collect models to the driver after checking that they are small enough to send to the executors."""
    n_nodes = models.agg(F.sum(array_size("nodes"))).first()[0] or 0
    if n_nodes > max_nodes:
        raise ValueError(
            f"these models hold {n_nodes} nodes; load at most {max_nodes} at a time"
        )
    table = models.select(*MODELS_SCHEMA).toArrow()
    records = table.drop_columns("nodes").to_pylist()
    return [
        TreeModel(**record, nodes=nodes.values)
        for record, nodes in zip(records, table["nodes"])
    ]


def models_frame(spark: SparkSession, models: Sequence[TreeModel]) -> DataFrame:
    """Build a DataFrame with one row per model."""
    return create_summary_frame(
        spark,
        ({name: getattr(model, name) for name in MODELS_SCHEMA} for model in models),
        MODELS_SCHEMA,
    )


def save_model(spark: SparkSession, model: TreeModel, path: str) -> None:
    """Save a model and its parameters as a single-row Parquet table."""
    overwrite_parquet(models_frame(spark, [model]), path)


def load_model(spark: SparkSession, path: str) -> TreeModel:
    """Load a model written by ``save_model``."""
    models = (
        collect_models(read_parquet(spark, path, MODELS_SCHEMA))
        if files.exists(spark, path)
        else []
    )
    if len(models) != 1:
        raise ModelNotFoundError(f"expected one model at {path}, found {len(models)}")
    return models[0]
