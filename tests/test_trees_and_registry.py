import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from shelfcast.models.registry import Registry, latest_model, get_pinned_model
from shelfcast.models.trees import (
    ModelNotFoundError,
    collect_models,
    load_model,
    save_model,
)
from shelfcast.operators.features import with_features
from shelfcast.schema import LABEL, MODEL_FEATURES, MODELS_SCHEMA
from tests.support import column, frame, make_model_row, series, make_decision_stump


def make_random_tree(
    rng: random.Random, tree_id: int, node_id: int = 0, depth: int = 0
) -> list[dict]:
    """Build a random unbalanced tree with non-contiguous node IDs, where splits may have a separate null branch."""
    if depth == 5 or rng.random() < 0.25:
        return [{"tree": tree_id, "node": node_id, "leaf": rng.uniform(-1, 1)}]
    children = {
        "if_less": 3 * node_id + 1,
        "if_not_less": 3 * node_id + 2,
        "if_null": 3 * node_id + rng.randint(1, 3),
    }
    split = {
        "tree": tree_id,
        "node": node_id,
        "feature": rng.choice(MODEL_FEATURES),
        "threshold": rng.randint(0, 3),
    }
    subtrees = (
        make_random_tree(rng, tree_id, child_id, depth + 1)
        for child_id in sorted(set(children.values()))
    )
    return [split | children, *(node for subtree in subtrees for node in subtree)]


def traverse_tree(nodes_by_id: dict, tree_id: int, row) -> float:
    node = nodes_by_id[tree_id, 0]
    while "leaf" not in node:
        value = row[node["feature"]]
        branch = (
            "if_null"
            if value is None
            else "if_less" if value < node["threshold"] else "if_not_less"
        )
        node = nodes_by_id[tree_id, node[branch]]
    return node["leaf"]


def test_predictions_match_reference_traversal_before_and_after_saving(spark, tmp_path):
    rng = random.Random(1)
    nodes = [node for tree_id in range(12) for node in make_random_tree(rng, tree_id)]
    rng.shuffle(nodes)
    model = collect_models(
        frame(spark, MODELS_SCHEMA, [make_model_row(1, 1, nodes, base=0.5)])
    )[0]
    save_model(spark, model, str(tmp_path))
    reloaded = load_model(spark, str(tmp_path))
    assert reloaded == model

    feature_rows = (
        [rng.choice([None, -1, 0, 1, 2, 2.5, 3]) for _ in MODEL_FEATURES]
        for _ in range(300)
    )
    features_df = frame(spark, dict.fromkeys(MODEL_FEATURES, "double"), feature_rows)
    nodes_by_id = {(node["tree"], node["node"]): node for node in nodes}
    for row in features_df.withColumns(
        {"before": model.predict(), "after": reloaded.predict()}
    ).collect():
        assert (
            row.before
            == row.after
            == pytest.approx(
                0.5
                + sum(traverse_tree(nodes_by_id, tree_id, row) for tree_id in range(12))
            )
        )


def test_oversized_models_are_not_loaded(spark):
    with pytest.raises(ValueError, match="2 nodes"):
        collect_models(
            frame(spark, MODELS_SCHEMA, [make_model_row(1, 1), make_model_row(2, 2)]),
            max_nodes=1,
        )


@pytest.fixture
def models(spark):
    rows = [
        make_model_row(50, 1, default=True),
        make_model_row(10, 2),
        make_model_row(20, 2),
        make_model_row(60, 9, name="trial", default=True),
        make_model_row(92, None, base=10.0),
        make_model_row(91, None, base=99.0),
        make_model_row(90, None, base=11.0),
    ]
    return frame(spark, MODELS_SCHEMA, rows)


def test_latest_model_selects_highest_version_then_highest_id(models):
    assert latest_model(models).model_id == 20


def test_pinned_model_prefers_explicit_version_then_default_then_latest(models):
    assert get_pinned_model(models, version=2).model_id == 20
    assert get_pinned_model(models).model_id == 50
    assert get_pinned_model(models.withColumn("is_default", lit(False))).model_id == 20


def test_missing_model_raises(spark, models, tmp_path):
    with pytest.raises(ModelNotFoundError):
        latest_model(models, "Weekly_Demand")
    with pytest.raises(ModelNotFoundError, match="version 9"):
        get_pinned_model(models, version=9)
    with pytest.raises(ModelNotFoundError):
        load_model(spark, str(tmp_path / "nothing"))


def test_register_increments_versions_and_is_idempotent(spark, tmp_path):
    registry = Registry(spark, str(tmp_path / "registry"))
    first_model = make_decision_stump(spark)
    second_model = replace(make_decision_stump(spark, threshold=0.0), model_id=2)
    assert [
        registry.register(model) for model in (first_model, second_model, first_model)
    ] == [1, 2, 1]
    assert registry.register(replace(first_model, model_id=3), "trial") == 1

    features_df = with_features(series(spark, [1, 1]))
    assert column(
        features_df.withColumn("yhat", latest_model(registry.models()).predict()),
        "yhat",
    ) == [3, 2]
    assert column(
        features_df.withColumn(
            "yhat", get_pinned_model(registry.models(), version=1).predict()
        ),
        "yhat",
    ) == [3, 1]


def test_pin_updates_default_flag_only_for_same_model_name(spark, models, tmp_path):
    registry = Registry(spark, str(tmp_path))
    registry.adopt(models)
    registry.pin(2)
    with pytest.raises(ModelNotFoundError):
        registry.pin(7)
    assert column(registry.models().filter("is_default"), "model_id", "model_id") == [
        20,
        60,
    ]
