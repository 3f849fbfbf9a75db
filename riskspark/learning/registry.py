"""Persistent model registry: add, list, train, evaluate and remove models by name."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskspark.functions.sql import create_small_dataframe
from riskspark.learning.cross_validation import FinishedRun, Run, train_runs
from riskspark.learning.settings import Settings
from riskspark.learning.training_set import TrainingSet
from riskspark.limits import collect_models
from riskspark.operators.labels import join_resolved_labels
from riskspark.operators.metrics import ranking_metrics
from riskspark.sources.feature_store import FeatureStore
from riskspark.sources.files import Folder, safe_folder_name
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

MODEL_TYPE = "trees"
# Maximum number of models held in memory and trained in shared passes over the data.
MAX_CONCURRENT_MODELS = 8

_REGISTRY_SCHEMA = (
    "model_name string, model_type string, boosting_type string, n_cv_fold int, "
    "num_boost_round int, fitted boolean, status string, message string, fold_models int, "
    "oof_rows bigint, train_score double, test_score double, run_folder string"
)


def _settings(model: Row) -> Settings:
    return Settings(model.boosting_type, model.num_boost_round, model.n_cv_fold)


def _run_folder(model: Row, data: TrainingSet) -> str:
    return f"{safe_folder_name(model.model_name)}/{_settings(model).label}-{data.fingerprint[:12]}"


class ModelRegistry:
    """A table keyed by exact model name, plus a folder for each model's runs."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._table = StoredTable(folder / "registry", key=["model_name"])

    def listing(self) -> DataFrame:
        """Return each model's settings, status and the score or error from its last training run."""
        return self._table.read() if self._table.exists() else self._rows([])

    def add(self, model_name: str, boosting: str, rounds: int, folds: int) -> None:
        """Register an unfitted model. Raises ``ValueError`` on a duplicate name or invalid settings."""
        settings = Settings(boosting, rounds, folds)
        if self._find(model_name):
            raise ValueError(f"a model named {model_name!r} exists already")
        model = {
            "model_name": model_name,
            "model_type": MODEL_TYPE,
            "boosting_type": settings.boosting,
            "n_cv_fold": settings.folds,
            "num_boost_round": settings.rounds,
            "fitted": False,
        }
        self._table.upsert(self._rows([model]))

    def adopt(self, specs_df: DataFrame) -> None:
        """Upsert new and changed model settings, skipping models that are already fitted."""
        if self._table.exists():
            changed_df = specs_df.exceptAll(self.listing().select(specs_df.columns))
            specs_df = changed_df.join(
                self.listing().filter("fitted"), "model_name", "left_anti"
            )
        self._table.upsert(
            self._rows([]).unionByName(specs_df, allowMissingColumns=True)
        )

    def remove(self, model_name: str) -> None:
        """Remove a model from the registry without deleting its files."""
        self._get(model_name)
        self._table.replace(self.listing().filter(F.col("model_name") != model_name))

    def train(
        self, model_name: str, prepare_data: Callable[[], TrainingSet]
    ) -> FinishedRun:
        """Train one model, or retrain it if the data has changed, and record its score.

        The name and settings are validated before any data is prepared.
        """
        model = self._get(model_name)
        _settings(model)
        data = prepare_data()
        return self._complete(model, data, self._open_run(model, data))

    def train_unfitted(self, prepare_data: Callable[[], TrainingSet]) -> None:
        """Train every unfitted model, recording failures without stopping the other models.

        The data is prepared once, and only if at least one model has valid settings. Models share
        their passes over it. If shared training fails, each model is retried individually to
        isolate the failure.
        """
        prepare_data = cache(prepare_data)
        unfitted = collect_models(self.listing().filter("NOT fitted"))
        for start in range(0, len(unfitted), MAX_CONCURRENT_MODELS):
            runs: dict[Row, Run | None] = {}
            for model in unfitted[start : start + MAX_CONCURRENT_MODELS]:
                with self._noting_failure(model):
                    _settings(model)
                    runs[model] = self._open_run(model, prepare_data())
            try:
                if runs:
                    train_runs(prepare_data(), list(runs.values()))
            except Exception as error:
                log.warning("training %d models together failed: %s", len(runs), error)
                runs = dict.fromkeys(runs)
            for model, run in runs.items():
                with self._noting_failure(model):
                    self._complete(
                        model,
                        prepare_data(),
                        run or self._open_run(model, prepare_data()),
                    )

    def evaluate(
        self,
        model_name: str,
        store: FeatureStore,
        labels_df: DataFrame,
        combine: str = "last",
    ) -> tuple[DataFrame, float | None]:
        """Apply a saved model to the store's scoring features and record its test score.

        Returns the scored customers and the risk score over labelled customers with status ``ok``.
        """
        scored_df, _ = self.finished_run(model_name).score(store, combine)
        with scratch_scope():
            labelled_df = materialize(
                join_resolved_labels(scored_df.filter("status = 'ok'"), labels_df)
            )
            metric_rows = (
                ranking_metrics(labelled_df, ["status"]).select("risk_score").collect()
            )
        score = metric_rows[0].risk_score if metric_rows else None
        self._update(self._get(model_name), test_score=score)
        return scored_df, score

    def finished_run(self, model_name: str) -> FinishedRun:
        """Return the latest run of a fitted model, from which its fold models can be loaded."""
        model = self._get(model_name)
        if model.run_folder:
            if run := FinishedRun.find(
                self._folder / model.run_folder, _settings(model)
            ):
                return run
        raise LookupError(f"the model {model_name!r} has not been trained here")

    @contextmanager
    def _noting_failure(self, model: Row) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            log.warning("model %r failed: %s", model.model_name, error)
            self._update(model, status="failed", message=str(error))

    def _open_run(self, model: Row, data: TrainingSet) -> Run:
        return Run(data, _settings(model), self._folder / _run_folder(model, data))

    def _complete(self, model: Row, data: TrainingSet, active_run: Run) -> FinishedRun:
        train_runs(data, [active_run])
        run = active_run.finish()
        self._update(
            model,
            fitted=True,
            status="ok",
            message=None,
            fold_models=len(run.model_folders),
            oof_rows=run.oof_rows,
            train_score=run.risk_score,
            test_score=None,
            run_folder=_run_folder(model, data),
        )
        return run

    def _rows(self, models: list[dict[str, Any]]) -> DataFrame:
        return create_small_dataframe(self._folder.spark, models, _REGISTRY_SCHEMA)

    def _update(self, model: Row, **changes: Any) -> None:
        self._table.upsert(self._rows([model.asDict() | changes]))

    def _find(self, model_name: str) -> Row | None:
        return self.listing().filter(F.col("model_name") == model_name).first()

    def _get(self, model_name: str) -> Row:
        if model := self._find(model_name):
            return model
        raise LookupError(f"there is no model named {model_name!r}")
