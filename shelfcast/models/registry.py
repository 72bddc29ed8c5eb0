"""Model registry: register versions under a stable name and resolve which version to serve."""

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfcast.models.trees import (
    ModelNotFoundError,
    TreeModel,
    collect_models,
    models_frame,
)
from shelfcast.schema import MODEL_NAME, MODELS_SCHEMA
from shelfcast.sources import files
from shelfcast.sources.sinks import overwrite_partitions, write_json
from shelfcast.sources.tables import read_parquet

DEFAULTS_FILE = "_defaults.json"


def get_registered_versions(models: DataFrame, name: str = MODEL_NAME) -> DataFrame:
    """Filter a model table to the registered versions of ``name``."""
    return models.filter(
        (col("display_name") == name) & col("model_version").isNotNull()
    )


def get_candidate_models(models: DataFrame, name: str = MODEL_NAME) -> list[TreeModel]:
    """Return the unversioned models for ``name``, oldest first."""
    candidates = collect_models(
        models.filter((col("display_name") == name) & col("model_version").isNull())
    )
    return sorted(candidates, key=lambda model: (model.created_at, model.model_id))


def require_models(models: DataFrame, description: str) -> list[TreeModel]:
    """Collect the models in a model table, raising ``ModelNotFoundError`` if it is empty."""
    if loaded_models := collect_models(models):
        return loaded_models
    raise ModelNotFoundError(f"found no {description}")


def _select_preferred_model(
    registered: DataFrame, description: str, *priority_cols: str
) -> TreeModel:
    ranked = registered.orderBy(
        *priority_cols, "model_version", "model_id", ascending=False
    )
    return require_models(ranked.limit(1), description)[0]


def latest_model(models: DataFrame, name: str = MODEL_NAME) -> TreeModel:
    """Return the latest version of ``name``, breaking ties by highest model id."""
    return _select_preferred_model(
        get_registered_versions(models, name), f"registered version of {name!r}"
    )


def get_pinned_model(
    models: DataFrame, name: str = MODEL_NAME, version: int | None = None
) -> TreeModel:
    """Return the rollback target: ``version`` if given, otherwise the default version, falling back to the latest."""
    if version is None:
        return _select_preferred_model(
            get_registered_versions(models, name),
            f"registered version of {name!r}",
            "is_default",
        )
    matching_models = get_registered_versions(models, name).filter(
        col("model_version") == version
    )
    return _select_preferred_model(matching_models, f"version {version} of {name!r}")


@dataclass(frozen=True)
class Registry:
    """An append-only model table partitioned by version. Concurrent writers are not supported.

    Each version is a single file containing the whole model, so registration is atomic and existing versions are
    never rewritten. Models are identified by id and registered at most once.
    """

    spark: SparkSession
    folder: str

    def models(self) -> DataFrame:
        """Return all registered models."""
        if not files.exists(self.spark, self.folder):
            return models_frame(self.spark, [])
        is_default = col("is_default")
        for name, model_id in self._defaults().items():
            is_pinned = col("model_id").eqNullSafe(model_id)
            is_default = when(col("display_name") == name, is_pinned).otherwise(
                is_default
            )
        return (
            read_parquet(self.spark, self.folder, MODELS_SCHEMA)
            .withColumn("is_default", is_default)
            .select(*MODELS_SCHEMA)
        )

    def adopt(self, models: DataFrame) -> None:
        """Import registered versions from another model table, skipping model ids that already exist."""
        registered = models.filter(col("model_version").isNotNull())
        self._add(registered.join(self.models(), "model_id", "left_anti"))

    def register(self, model: TreeModel, name: str = MODEL_NAME) -> int:
        """Register a model as the next version of ``name``, unless already registered, and return its version."""
        version = col("model_version")
        matching_version = when(col("model_id") == model.model_id, version)
        existing_version, max_version = (
            get_registered_versions(self.models(), name)
            .agg(F.max(matching_version), F.max(version))
            .first()
        )
        if existing_version is not None:
            return existing_version
        entry = replace(
            model,
            display_name=name,
            model_version=(max_version or 0) + 1,
            is_default=False,
        )
        self._add(models_frame(self.spark, [entry]))
        return entry.model_version

    def served(self, name: str = MODEL_NAME) -> TreeModel:
        """Return the pinned version of ``name``, or the latest version if none is pinned."""
        return get_pinned_model(self.models(), name)

    def pin(
        self, version: int, name: str = MODEL_NAME, model_id: int | None = None
    ) -> None:
        """Serve a version until the pin is changed or cleared. Pins are stored separately from the model files.

        ``model_id`` disambiguates imported models that share a version number.
        """
        models = (
            self.models()
            if model_id is None
            else self.models().filter(col("model_id") == model_id)
        )
        self._mark(name, get_pinned_model(models, name, version).model_id)

    def unpin(self, name: str = MODEL_NAME) -> None:
        """Clear the pin so the latest registered version is always served."""
        self._mark(name, None)

    def _mark(self, name: str, model_id: int | None) -> None:
        write_json(
            self.spark,
            {**self._defaults(), name: model_id},
            f"{self.folder}/{DEFAULTS_FILE}",
        )

    def _defaults(self) -> dict[str, int | None]:
        path = f"{self.folder}/{DEFAULTS_FILE}"
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )

    def _add(self, models: DataFrame) -> None:
        # Write each model to a new partition. A plain append would also commit files left by an interrupted write.
        overwrite_partitions(
            models, self.folder, "model_version", "model_id", keep_others=True
        )
