"""A self-contained fold model for scoring: trees, settings, category codes and input names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.layout import KEY
from riskspark.learning.binning import MISSING_BIN, Binning
from riskspark.learning.boosting import Booster
from riskspark.learning.ensemble import Ensemble
from riskspark.learning.settings import Settings
from riskspark.learning.training_set import TrainingSet
from riskspark.learning.tree import Tree
from riskspark.operators.encoding import CategoryCodes
from riskspark.operators.matrix import InputNames, build_input_matrix
from riskspark.sources.files import Folder, unique_name

TREES_FILE = "trees.parquet"
_METADATA_FILE = "model.json"
_CODES_FOLDER = "codes"

_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "categories": pa.list_(pa.string()),
        "missing_left": pa.bool_(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "leaf_value": pa.float64(),
        "gain": pa.float64(),
    }
)
TREES_SCHEMA = pa.schema(
    {"round_no": pa.int32(), "weight": pa.float64(), "nodes": pa.list_(_NODE_TYPE)}
)


def _export_nodes(tree: Tree, binning: Binning) -> list[dict[str, Any]]:
    """Convert a bin-based tree to nodes that use input names, thresholds and category codes."""
    nodes = []
    for node_index, (left, input_index) in enumerate(
        zip(tree.left, tree.input_no, strict=True)
    ):
        if left == node_index:
            nodes.append({"leaf_value": tree.value[node_index]})
            continue
        goes_left = tree.goes_left(node_index, binning.widths[input_index])
        split = {
            "feature": binning.inputs.names[input_index],
            "missing_left": goes_left[MISSING_BIN],
            "left_node": left,
            "right_node": left + 1,
            "gain": tree.gain[node_index],
        }
        bin_edges, left_bins = binning.marks[input_index], np.flatnonzero(goes_left[1:])
        if split["feature"] in binning.inputs.categorical:
            split["categories"] = [str(code) for code in left_bins]
        else:
            split["threshold"] = (
                bin_edges[left_bins[-1]] if left_bins[-1] < len(bin_edges) else np.inf
            )
        nodes.append(split)
    return nodes


def _build_tree_row(
    round_no: int, weight: float, nodes: list[dict[str, Any]]
) -> pa.Table:
    return pa.table([[round_no], [weight], [nodes]], schema=TREES_SCHEMA)


@dataclass(frozen=True)
class FoldModel:
    """One fold's trained model. Tree 0 of ``ensemble`` is a single leaf with the base margin."""

    settings: Settings
    fold: int
    inputs: InputNames
    codes: CategoryCodes
    ensemble: Ensemble

    @classmethod
    def of_booster(cls, booster: Booster, data: TrainingSet) -> FoldModel:
        """Build a model from a trained booster, truncated to its best round."""
        trees = [_build_tree_row(0, 1.0, [{"leaf_value": booster.start}])]
        for i, tree in enumerate(booster.trees[: booster.best_round]):
            trees.append(
                _build_tree_row(
                    i + 1, booster.weights[i], _export_nodes(tree, data.binning)
                )
            )
        ensemble = Ensemble(pa.concat_tables(trees))
        return cls(
            booster.settings, booster.fold, data.binning.inputs, data.codes, ensemble
        )

    def save(self, parent: Folder, name: str) -> None:
        """Save to the new subfolder ``name``, staging first so a partial model is never visible."""
        staging = parent / unique_name(f"unfinished-{name}")
        staging.write_arrow(TREES_FILE, self.ensemble.trees)
        self.codes.save_copy(staging / _CODES_FOLDER)
        metadata = {
            "settings": asdict(self.settings),
            "fold": self.fold,
            "inputs": self.inputs.to_json(),
            "code_files": (staging / _CODES_FOLDER).names(),
        }
        staging.write_json(_METADATA_FILE, metadata)
        staging.move_to(parent / name)

    @classmethod
    def load(cls, folder: Folder) -> FoldModel:
        """Load a model from ``folder`` alone. Raise ``FileNotFoundError`` if it is incomplete."""
        incomplete_error = FileNotFoundError(f"{folder.path} holds no complete model")
        if not (folder.has(_METADATA_FILE) and folder.has(TREES_FILE)):
            raise incomplete_error
        metadata = folder.read_json(_METADATA_FILE)
        if (folder / _CODES_FOLDER).names() != metadata["code_files"]:
            raise incomplete_error
        return cls(
            Settings(**metadata["settings"]),
            metadata["fold"],
            InputNames.from_json(metadata["inputs"]),
            CategoryCodes.load_copy(folder / _CODES_FOLDER),
            Ensemble(folder.read_arrow(TREES_FILE)),
        )


def score_customers(
    models: Sequence[FoldModel], features: DataFrame, half: bool = False
) -> DataFrame:
    """Score stored features, matched by name, by averaging the probabilities of one run's models.

    Customers with a category not seen in training get ``status`` ``unseen_category`` and a null
    ``prediction``. ``half`` rounds the inputs to half precision, as in training.
    """
    inputs, codes = models[0].inputs, models[0].codes
    value_exprs = {
        name: f"INT(inputs[{i}])" if name in inputs.categorical else f"inputs[{i}]"
        for i, name in enumerate(inputs.names)
    }
    probability = sum(
        model.ensemble.probability(value_exprs) for model in models
    ) / len(models)
    return build_input_matrix(features, codes, inputs, half).select(
        KEY,
        F.expr("IF(unseen_columns = 0, 'ok', 'unseen_category') AS status"),
        F.when(F.expr("unseen_columns = 0"), probability).alias("prediction"),
    )
