"""The training loop for gradient boosting, boosting with dropout (DART) and random forests.

Dropout follows Rashmi and Gilad-Bachrach, "DART: Dropouts meet Multiple Additive Regression Trees".
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import astuple, dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from riskspark.learning.growth import TreeGrower
from riskspark.learning.passes import (
    MARGIN_GRID,
    TreeSampleSpec,
    MarginSpec,
    ModelSnapshot,
    TrainingRows,
    round_to_grid,
)
from riskspark.learning.settings import Intervals, Settings
from riskspark.learning.training_set import TrainingSet
from riskspark.learning.tree import GrowingTree, Tree
from riskspark.limits import MAX_REEVALUATED_TREES, MAX_BROADCAST_TREES
from riskspark.operators.metrics import cross_entropy, ranking_metrics
from riskspark.operators.sampling import in_bag
from riskspark.operators.stopping import METRIC_DIRECTIONS, EarlyStoppingMonitor
from riskspark.session import run_concurrently
from riskspark.sources.workspace import ScratchTable

# Dropout and feature sampling use separate RNG streams, determined only by the seed and the round.
_DROPOUT_DRAWS, _INPUT_DRAWS = range(2)

# Random forest trees are independent, so this many are grown in the same passes over the data.
FOREST_TREES_PER_BATCH = 32
# Evaluation is batched into one job, deferred until this many rounds are pending or the model
# could stop early.
MAX_UNEVALUATED_ROUNDS = 32


@dataclass(eq=False)
class Booster:
    """Training state of one fold's model: its trees, tree weights and per-round metrics.

    ``inputs`` lists the feature indices available for splits. ``unrated`` maps each round awaiting
    evaluation to a snapshot of the tree weights after that round.
    """

    settings: Settings
    fold: int
    start: float
    inputs: Sequence[int]
    intervals: Intervals = Intervals()
    trees: list[Tree] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ratings: list[dict[str, Any]] = field(default_factory=list)
    unrated: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._watch = EarlyStoppingMonitor(self.settings.patience)

    @property
    def last_certain_round(self) -> int:
        """The last round guaranteed to run, regardless of pending evaluation results."""
        if not self.settings.stops_early:
            return self.settings.rounds
        if self._watch.stalled:
            return self._watch.verdict().stop_round
        return min(self.settings.rounds, self._watch.earliest_stop)

    def next_rounds(self) -> range:
        """Return the next round (a batch for a random forest), or an empty range when finished."""
        completed_rounds = len(self.trees)
        interval_ends = [
            (completed_rounds // interval + 1) * interval
            for interval in astuple(self.intervals)
        ]
        batch_size = FOREST_TREES_PER_BATCH if self.settings.boosting == "rf" else 1
        last_round = min(
            self.last_certain_round, completed_rounds + batch_size, *interval_ends
        )
        return range(completed_rounds + 1, last_round + 1)

    def is_on_curve(self, round_no: int) -> bool:
        """Whether a round is fully evaluated: at each learning curve interval, or if it may be last."""
        return (
            round_no % self.intervals.curve == 0 or round_no == self.last_certain_round
        )

    @property
    def is_save_due(self) -> bool:
        """Whether the latest round ends a checkpoint interval or is a learning curve point."""
        return len(self.trees) % self.intervals.save == 0 or self.is_on_curve(
            len(self.trees)
        )

    @property
    def best_round(self) -> int:
        """The number of trees to keep."""
        best = self._watch.verdict().best_round if self.settings.stops_early else None
        return best or len(self.trees)

    def bag(self, round_no: int) -> str:
        """Return the SQL predicate for a round's in-bag rows. Random forests resample every tree."""
        settings = self.settings
        rounds_per_bag = 1 if settings.boosting == "rf" else settings.rounds_per_bag
        return in_bag(
            settings.seed, (round_no - 1) // rounds_per_bag, settings.bag_fraction
        )

    def sampled_inputs(self, round_no: int) -> np.ndarray:
        """Sample the feature indices that a round may split on."""
        size = max(1, round(len(self.inputs) * self.settings.input_fraction))
        rng = np.random.default_rng([self.settings.seed, _INPUT_DRAWS, round_no])
        return np.sort(rng.choice(self.inputs, size, replace=False))

    def learning_weights(self) -> np.ndarray:
        """Return the tree weights for the margin from which the next tree's gradients are computed."""
        weights = self.weights * (self.settings.boosting != "rf")
        weights[self._dropped()] = 0
        return weights

    def padded(self, weights: np.ndarray) -> np.ndarray:
        """Right-pad ``weights`` with zeros to the current number of trees."""
        return np.pad(weights, (0, len(self.trees) - len(weights)))

    def add(self, tree: Tree) -> None:
        """Append the next round's tree and normalize the weights of the new and dropped trees."""
        dropped = self._dropped()
        self.trees.append(tree)
        if self.settings.boosting == "rf":
            self.weights = np.full(len(self.trees), 1 / len(self.trees))
        else:
            self.weights = np.append(
                self.weights, self.settings.learning_rate / (len(dropped) + 1)
            )
            self.weights[dropped] *= len(dropped) / (len(dropped) + 1)

    def record(self, metrics: dict[str, Any]) -> None:
        """Record a round's evaluation result: ``round_no`` and metrics such as ``valid_log_loss``."""
        self.ratings.append(metrics)
        self.unrated.pop(metrics["round_no"], None)
        self._watch.observe(
            metrics["round_no"],
            {m: metrics.get(f"valid_{m}") for m in METRIC_DIRECTIONS},
        )

    def _dropped(self) -> np.ndarray:
        """Return the indices of the trees that DART drops in the next round."""
        settings, n_trees = self.settings, len(self.trees)
        rng = np.random.default_rng([settings.seed, _DROPOUT_DRAWS, n_trees + 1])
        if settings.boosting != "dart" or rng.random() >= settings.dropout_chance:
            return np.zeros(0, dtype=int)
        size = min(rng.binomial(n_trees, settings.drop_fraction), settings.most_dropped)
        return rng.permutation(n_trees)[:size]


class MarginTable:
    """Training rows with a materialized margin per booster, and the tree weights those include.

    Newer trees are sent to executors with each task. Once re-evaluating them every round has cost
    about as much as a write, the margins are checkpointed to shared storage. This keeps the lineage
    bounded, and recovering from a lost executor only requires rereading a file.
    """

    def __init__(self, data: TrainingSet, boosters: Sequence[Booster]) -> None:
        spark = data.rows.sparkSession
        self._most_shipped = MAX_BROADCAST_TREES.of(spark)
        self._most_rewalked = MAX_REEVALUATED_TREES.of(spark)
        self._included = {booster: np.zeros(0) for booster in boosters}
        self._rewalked = 0
        self._written: ScratchTable | None = None
        zero_margins = f"array_repeat(0D, {len(boosters)}) AS margins"
        self.passes = TrainingRows(
            data.rows.selectExpr("*", zero_margins), data.binning.cell_type
        )

    def margin(self, booster: Booster, weights: np.ndarray) -> MarginSpec:
        """Build the spec for computing the margin of ``booster`` with ``weights`` on its first trees."""
        if not weights.any():
            return MarginSpec(booster.start, None, ())
        new_weights = booster.padded(weights)
        old_weights = booster.padded(self._included[booster])
        pending_trees = []
        for i in np.flatnonzero(new_weights != old_weights):
            tree = booster.trees[i]
            new_values, old_values = (
                round_to_grid(w[i] * tree.value, MARGIN_GRID)
                for w in (new_weights, old_weights)
            )
            pending_trees.append(tree._replace(value=new_values - old_values))
        return MarginSpec(
            booster.start, list(self._included).index(booster), tuple(pending_trees)
        )

    def begin_round(self, boosters: Sequence[Booster]) -> None:
        """Checkpoint the margins of these boosters if due, and ensure the rows are cached."""
        weights = {b: w for b in boosters if (w := b.learning_weights()).any()}
        pending_counts = [
            np.count_nonzero(w != b.padded(self._included[b]))
            for b, w in weights.items()
        ]
        self._rewalked += max(pending_counts, default=0)
        if (
            self._rewalked > self._most_rewalked
            or sum(pending_counts) > self._most_shipped
        ):
            self._catch_up(weights, 0)
            self._rewalked = 0
        if not self.passes.rows.is_cached:
            self.passes.rows.persist()

    def approach(self, weights: Mapping[Booster, np.ndarray]) -> None:
        """Checkpoint margins for ``weights`` until the pending trees fit the broadcast limit."""
        self._catch_up(weights, self._most_shipped)

    def out_of_fold(self) -> DataFrame:
        """Return each booster's out-of-fold predictions at its best round, keyed by ``stage``."""
        weights = {b: b.weights[: b.best_round] for b in self._included}
        self.approach(weights)
        snapshots = [
            ModelSnapshot(self.margin(b, weights[b]), b.settings.folds, b.fold)
            for b in weights
        ]
        return self.passes.predictions(snapshots)

    def close(self) -> None:
        """Unpersist the rows and discard the margin checkpoint."""
        self.passes.rows.unpersist()
        if self._written:
            self._written.discard()

    def _catch_up(
        self, weights: Mapping[Booster, np.ndarray], max_pending: int
    ) -> None:
        """Checkpoint margins for ``weights`` in batches until at most ``max_pending`` trees remain."""
        applied_weights = {
            booster: booster.padded(w) for booster, w in self._included.items()
        }
        target_weights = {booster: booster.padded(w) for booster, w in weights.items()}
        pending = [
            (b, i)
            for b in target_weights
            for i in np.flatnonzero(target_weights[b] != applied_weights[b])
        ]
        for offset in range(0, len(pending) - max_pending, self._most_shipped):
            for booster, i in pending[offset : offset + self._most_shipped]:
                applied_weights[booster][i] = target_weights[booster][i]
            margins = [
                self.margin(booster, w) for booster, w in applied_weights.items()
            ]
            checkpoint = ScratchTable(self.passes.with_margins(margins))
            self.close()
            self._written, self.passes = checkpoint, self.passes._replace(
                rows=checkpoint.rows
            )
            self._included = {
                booster: w.copy() for booster, w in applied_weights.items()
            }


def train(
    data: TrainingSet,
    boosters: Sequence[Booster],
    save: Callable[[Booster], None] = lambda booster: None,
    pause_at: Mapping[int, int] | None = None,
) -> None:
    """Train all boosters to completion, sharing passes over the data.

    Each boosted tree is fitted to gradients computed from its own round's margins. ``save`` is
    called at each booster's intervals and when it finishes. ``pause_at`` maps a fold to the round
    after which no new round is started.
    """
    grower = TreeGrower(data)
    with closing(MarginTable(data, boosters)) as margin_table:
        while True:
            unpaused = [
                b
                for b in boosters
                if len(b.trees) < (pause_at or {}).get(b.fold, np.inf)
            ]
            if not (
                active := [booster for booster in unpaused if booster.next_rounds()]
            ):
                return
            _train_round(data, margin_table, grower, active)
            to_save = [booster for booster in active if booster.is_save_due]
            to_evaluate = [
                b
                for b in active
                if b in to_save or len(b.unrated) >= MAX_UNEVALUATED_ROUNDS
            ]
            _evaluate_rounds(data, margin_table, to_evaluate)
            for booster in to_save:
                save(booster)


def _train_round(
    data: TrainingSet,
    margin_table: MarginTable,
    grower: TreeGrower,
    boosters: Sequence[Booster],
) -> None:
    """Grow the next tree of each booster, or the next batch of trees for a random forest."""
    margin_table.begin_round(boosters)
    booster_rounds = [
        (booster, round_no)
        for booster in boosters
        for round_no in booster.next_rounds()
    ]
    bins_per_feature = data.binning.widths
    is_categorical = data.binning.is_categorical
    growing_trees = [
        GrowingTree(b.sampled_inputs(r), bins_per_feature, is_categorical, b.settings)
        for b, r in booster_rounds
    ]
    sample_specs = [
        TreeSampleSpec(
            margin_table.margin(b, b.learning_weights()),
            b.settings.folds,
            b.fold,
            b.bag(r),
            g.inputs,
        )
        for (b, r), g in zip(booster_rounds, growing_trees, strict=True)
    ]
    trees = grower.grow(margin_table.passes, growing_trees, sample_specs)
    for (booster, round_no), tree in zip(booster_rounds, trees, strict=True):
        booster.add(tree)
        if booster.settings.stops_early or booster.is_on_curve(round_no):
            booster.unrated[round_no] = booster.weights.copy()


def _evaluate_rounds(
    data: TrainingSet, margin_table: MarginTable, boosters: Sequence[Booster]
) -> None:
    """Evaluate all pending rounds, computing ranking metrics only where the risk score is needed."""
    round_metrics = {(b, r): {"round_no": r} for b in boosters for r in b.unrated}
    ranked_rounds = [
        (b, r) for b, r in round_metrics if b.is_on_curve(r) or b.settings.can_stall
    ]

    def evaluate(rounds: list[tuple[Booster, int]], with_ranking: bool) -> None:
        if not rounds:
            return
        snapshots = [
            ModelSnapshot(
                margin_table.margin(b, b.unrated[r]),
                b.settings.folds,
                b.fold,
                b.is_on_curve(r),
            )
            for b, r in rounds
        ]
        predictions_df = margin_table.passes.predictions(snapshots)
        group_cols = ["stage", "validating"]
        if with_ranking:
            metrics_df = ranking_metrics(
                predictions_df, group_cols, group_rows=data.customers
            )
        else:
            metrics_df = cross_entropy(predictions_df, group_cols)
        metric_cols = ["n_rows", *(METRIC_DIRECTIONS if with_ranking else ["log_loss"])]
        for row in metrics_df.select(*group_cols, *metric_cols).collect():
            split = "valid" if row.validating else "train"
            round_metrics[rounds[row.stage]] |= {
                f"{split}_{name}": row[name] for name in metric_cols
            }

    if round_metrics:
        margin_table.approach(
            {booster: booster.weights for booster, _ in round_metrics}
        )
        spark = data.rows.sparkSession
        loss_only_rounds = [key for key in round_metrics if key not in ranked_rounds]
        run_concurrently(
            spark,
            lambda: evaluate(ranked_rounds, True),
            lambda: evaluate(loss_only_rounds, False),
        )
    for (booster, _), metrics in round_metrics.items():
        booster.record(metrics)
