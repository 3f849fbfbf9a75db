"""Resumable cross-validation runs.

A run's folder contains ``run.json`` (settings and a data fingerprint), ``progress/``, ``curve/``,
one model folder per fold, the out-of-fold predictions as a table and as CSV, and ``report.json``,
which holds the metrics and is written last.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from riskspark.layout import KEY, Layout
from riskspark.learning.boosting import Booster, MarginTable, train
from riskspark.learning.fold_model import FoldModel, score_customers
from riskspark.learning.progress import CheckpointStore, read_learning_curve
from riskspark.learning.settings import Intervals, Settings
from riskspark.learning.training_set import TrainingSet
from riskspark.operators.metrics import ranking_metrics
from riskspark.session import run_concurrently
from riskspark.sources.csv_files import OUT_OF_FOLD, PREDICTIONS, CsvExport
from riskspark.sources.feature_store import FeatureStore
from riskspark.sources.files import Folder
from riskspark.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

_RUN_FILE = "run.json"
_REPORT_FILE = "report.json"
_OUT_OF_FOLD_FOLDER = "out_of_fold"
_CURVE_FOLDER = "curve"


def _model_name(fold: int) -> str:
    return f"fold-{fold}"


@dataclass(frozen=True)
class FinishedRun:
    """Results of a completed run. ``risk_score`` is pooled over all folds, not averaged."""

    folder: Folder
    oof_rows: int
    oof_path: str
    risk_score: float | None
    log_loss: float | None
    fold_scores: list[float | None]

    @classmethod
    def find(cls, folder: Folder, settings: Settings) -> FinishedRun | None:
        """The run in ``folder`` if it has ended. One with other settings is refused."""
        if not folder.has(_REPORT_FILE):
            return None
        if folder.read_json(_RUN_FILE)["settings"] != asdict(settings):
            raise ValueError(f"{folder.path} holds a run with other settings")
        return cls(folder, **folder.read_json(_REPORT_FILE))

    @property
    def out_of_fold(self) -> DataFrame:
        """Each training customer's ``target``, ``fold`` and out-of-fold ``prediction``."""
        return StoredTable(self.folder / _OUT_OF_FOLD_FOLDER).read()

    @property
    def curve(self) -> DataFrame:
        """Training and validation metrics per fold, at each curve interval and the final round."""
        return read_learning_curve(self.folder / _CURVE_FOLDER)

    @property
    def model_folders(self) -> list[Folder]:
        """The folders of the saved fold models, in fold order."""
        return [
            self.folder / _model_name(fold) for fold in range(len(self.fold_scores))
        ]

    def load_models(self, combine: str = "last") -> list[FoldModel]:
        """Load the final fold's model for ``last``, or every fold's model for ``mean``."""
        if combine not in ("last", "mean"):
            raise ValueError(f"combine must be 'last' or 'mean', not {combine!r}")
        folders = self.model_folders if combine == "mean" else self.model_folders[-1:]
        return [FoldModel.load(folder) for folder in folders]

    def score(
        self, store: FeatureStore, combine: str = "last", strict: bool = False
    ) -> tuple[DataFrame, str]:
        """Score the store's test features with the saved models, caching by feature version.

        Writes all customers to a table, valid ones to CSV and those with an unseen category to a
        quarantine table. With ``strict``, an unseen category raises an error instead. Returns the
        scored DataFrame and the CSV path.
        """
        models = self.load_models(combine)
        features = store.load("test")
        if strict:
            models[0].codes.refuse_unseen(features, Layout.of_features(features.schema))
        folder = self.folder / "scores" / f"{combine}-{store.content_id('test')}"
        table = StoredTable(folder / "customers")
        quarantine = StoredTable(folder / "quarantine")
        if not table.exists():
            table.replace(score_customers(models, features))
        scored_df = table.read()
        if not quarantine.exists():
            quarantine.replace(scored_df.filter("status != 'ok'"))
        export = CsvExport(folder / "predictions", PREDICTIONS)
        return scored_df, export.path() or export.write(
            scored_df.filter("status = 'ok'")
        )


class Run:
    """Cross-validation of one configuration, resuming from any checkpoints in ``folder``.

    ``inputs`` restricts tree splits to the named inputs.
    """

    def __init__(
        self,
        data: TrainingSet,
        settings: Settings,
        folder: Folder,
        inputs: Collection[str] | None = None,
        intervals: Intervals = Intervals(),
    ) -> None:
        if settings.seed != data.seed:
            raise ValueError(
                f"the data was shuffled with seed {data.seed}, not {settings.seed}"
            )
        if settings.bins != data.binning.bins:
            raise ValueError(
                f"the data was cut into {data.binning.bins} bins, not {settings.bins}"
            )
        self._data = data
        self._settings = settings
        self._folder = folder
        names = data.binning.inputs.names
        input_indices = sorted(
            names.index(name) for name in (names if inputs is None else inputs)
        )
        self._claim_folder(
            settings=asdict(settings),
            data=data.fingerprint,
            inputs=input_indices,
            curve=intervals.curve,
        )
        self.boosters = [
            Booster(
                settings,
                fold,
                data.starting_margin(settings.folds, fold),
                input_indices,
                intervals,
            )
            for fold in range(settings.folds)
        ]
        self.progress = {
            b: CheckpointStore(
                folder / "progress" / _model_name(b.fold), folder / _CURVE_FOLDER, b
            )
            for b in self.boosters
        }

    @property
    def rounds_trained(self) -> list[int]:
        """The number of rounds trained per fold, excluding those restored from a checkpoint."""
        return [len(b.trees) - self.progress[b].restored_rounds for b in self.boosters]

    def models(self) -> list[FoldModel]:
        """Build the fold models from the boosters' current in-memory state."""
        return [FoldModel.of_booster(booster, self._data) for booster in self.boosters]

    def finish(self) -> FinishedRun:
        """Save the fold models, out-of-fold predictions and metrics. This is idempotent."""
        if any(booster.next_rounds() for booster in self.boosters):
            raise RuntimeError(
                f"the run in {self._folder.path} has rounds left to train"
            )
        if finished_run := FinishedRun.find(self._folder, self._settings):
            return finished_run
        predictions = self._stored_predictions()
        export = CsvExport(self._folder / f"{_OUT_OF_FOLD_FOLDER}_csv", OUT_OF_FOLD)
        metrics, path, _ = run_concurrently(
            self._folder.spark,
            lambda: self._rate(predictions),
            lambda: export.path() or export.write(predictions),
            self._save_models,
        )
        report = {"oof_rows": self._data.customers, "oof_path": path, **metrics}
        self._folder.write_json(_REPORT_FILE, report)
        log.info("finished %s: %s", self._settings.label, metrics)
        return FinishedRun(self._folder, **report)

    def _claim_folder(self, **metadata: object) -> None:
        if not self._folder.has(_RUN_FILE):
            self._folder.write_json(_RUN_FILE, metadata)
            return
        existing = self._folder.read_json(_RUN_FILE)
        if changed := [
            key for key, value in metadata.items() if existing.get(key) != value
        ]:
            raise ValueError(
                f"{self._folder.path} holds a run with other {' and '.join(changed)}"
            )

    def _stored_predictions(self) -> DataFrame:
        table = StoredTable(self._folder / _OUT_OF_FOLD_FOLDER)
        if table.exists():
            return table.read()
        with closing(MarginTable(self._data, self.boosters)) as margins:
            columns = [KEY, "target", "stage AS fold", "prediction"]
            return table.replace(margins.out_of_fold().selectExpr(*columns))

    def _save_models(self) -> None:
        for model in self.models():
            if not self._folder.has(_model_name(model.fold)):
                model.save(self._folder, _model_name(model.fold))

    def _rate(self, predictions: DataFrame) -> dict[str, object]:
        """Compute metrics for each fold and for an extra group that pools all folds."""
        pooled_id = self._settings.folds
        exploded_df = predictions.selectExpr(
            "*", f"explode(array(fold, {pooled_id})) AS part"
        )
        metrics_df = ranking_metrics(
            exploded_df, ["part"], group_rows=self._data.customers
        )
        rows = metrics_df.select("part", "risk_score", "log_loss").collect()
        risk_scores = {row.part: row.risk_score for row in rows}
        return {
            "risk_score": risk_scores.get(pooled_id),
            "log_loss": next(
                (row.log_loss for row in rows if row.part == pooled_id), None
            ),
            "fold_scores": [
                risk_scores.get(fold) for fold in range(self._settings.folds)
            ],
        }


def train_runs(
    data: TrainingSet, runs: Sequence[Run], pause_at: Mapping[int, int] | None = None
) -> None:
    """Train all folds of all runs together, checkpointing their progress."""
    checkpoints = {
        booster: store for run in runs for booster, store in run.progress.items()
    }
    train(
        data, list(checkpoints), lambda booster: checkpoints[booster].save(), pause_at
    )


def cross_validate(
    data: TrainingSet,
    settings: Settings,
    folder: Folder,
    inputs: Collection[str] | None = None,
) -> FinishedRun:
    """Start or resume a cross-validation run and train it to completion."""
    run = Run(data, settings, folder, inputs)
    train_runs(data, [run])
    return run.finish()
