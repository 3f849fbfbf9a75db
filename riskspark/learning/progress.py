"""Checkpointing of a fold's trees and learning curve, so that interrupted training can resume."""

from __future__ import annotations

import io
import json
import logging
import zipfile

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from riskspark.learning.boosting import Booster
from riskspark.learning.tree import Tree
from riskspark.operators.stopping import METRIC_DIRECTIONS
from riskspark.sources.files import Folder, unique_name

log = logging.getLogger(__name__)

_CURVE_SCHEMA = "fold int, dataset string, round_no int, n_rows bigint, log_loss double, risk_score double"


def read_learning_curve(folder: Folder) -> DataFrame:
    """Read a run's learning curve so far, with one row per fold, dataset and evaluated round."""
    return folder.spark.read.schema(_CURVE_SCHEMA).json(folder.path)


class CheckpointStore:
    """Stores trees and evaluation metrics in one file per checkpoint.

    Tree weights and random samples are not stored because they are derived from the seed.
    """

    def __init__(self, folder: Folder, curve_folder: Folder, booster: Booster) -> None:
        """Restore a new ``booster`` from the checkpoints in ``folder``."""
        self._folder = folder
        self._curve_folder = curve_folder
        self._booster = booster
        for filename in folder.names():
            if filename.startswith(self._prefix(len(booster.trees))):
                self._replay(filename)
        self.restored_rounds = self._saved_rounds = len(booster.trees)

    def save(self) -> None:
        """Write the rounds trained since the last checkpoint."""
        new_trees = self._booster.trees[self._saved_rounds :]
        eval_results = [
            r for r in self._booster.ratings if r["round_no"] > self._saved_rounds
        ]
        for eval_result in eval_results:
            if self._booster.is_on_curve(eval_result["round_no"]):
                self._add_to_curve(eval_result)
        buffer = io.BytesIO()
        arrays = [array for tree in new_trees for array in tree]
        np.savez_compressed(buffer, json.dumps(eval_results), *arrays)
        filename = unique_name(self._prefix(self._saved_rounds)) + ".npz"
        self._folder.write_bytes(filename, buffer.getvalue())
        self._saved_rounds = len(self._booster.trees)

    def _add_to_curve(self, eval_result: dict[str, float]) -> None:
        key = {"fold": self._booster.fold, "round_no": eval_result["round_no"]}
        filename = "fold-{fold}-round-{round_no:07d}.json".format(**key)
        points = [
            {
                **key,
                "dataset": dataset,
                "n_rows": eval_result.get(f"{dataset}_n_rows", 0),
            }
            | {
                metric: eval_result.get(f"{dataset}_{metric}")
                for metric in METRIC_DIRECTIONS
            }
            for dataset in ("train", "valid")
        ]
        if not self._curve_folder.has(filename):
            self._curve_folder.write_bytes(
                filename, "\n".join(map(json.dumps, points)).encode()
            )

    @staticmethod
    def _prefix(completed_rounds: int) -> str:
        return f"from-round-{completed_rounds + 1:07d}"

    def _replay(self, filename: str) -> None:
        try:
            eval_json, *arrays = np.load(
                io.BytesIO(self._folder.read_bytes(filename))
            ).values()
        except (zipfile.BadZipFile, EOFError, ValueError, Py4JJavaError):
            # Safe to skip: training is deterministic, so retraining these rounds gives the same result.
            log.warning(
                "ignoring the unreadable save %s/%s", self._folder.path, filename
            )
            return
        for start in range(0, len(arrays), len(Tree._fields)):
            self._booster.add(Tree(*arrays[start : start + len(Tree._fields)]))
        for eval_result in json.loads(str(eval_json)):
            self._booster.record(eval_result)
