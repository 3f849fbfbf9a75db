"""Training settings for a cross-validated tree ensemble."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

BOOSTING_TYPES = ("dart", "gbdt", "rf")


@dataclass(frozen=True)
class Settings:
    """Model hyperparameters, validated on construction.

    ``boosting`` is ``gbdt`` (gradient boosting), ``dart`` (boosting with dropout) or ``rf`` (a
    random forest). Trees grow best-first up to ``max_leaves`` leaves, with no depth limit unless
    ``max_depth`` is set. Numeric features are discretized into ``bins`` bins, one of which is
    reserved for missing values.
    """

    boosting: str = "dart"
    rounds: int = 10_500
    folds: int = 2
    seed: int = 42
    learning_rate: float = 0.01
    l2: float = 2.0
    max_leaves: int = 100
    max_depth: int | None = None
    bins: int = 255
    min_leaf_rows: int = 40
    input_fraction: float = 0.2
    bag_fraction: float = 0.5
    rounds_per_bag: int = 10
    patience: int = 1_500
    dropout_chance: float = 0.5
    drop_fraction: float = 0.1
    most_dropped: int = 50

    def __post_init__(self) -> None:
        errors = []
        if self.boosting not in BOOSTING_TYPES:
            errors.append(
                f"boosting must be one of {BOOSTING_TYPES}, not {self.boosting!r}"
            )
        min_values = {
            "rounds": 1,
            "folds": 2,
            "seed": 0,
            "l2": 0,
            "max_leaves": 2,
            "bins": 3,
            "min_leaf_rows": 1,
            "rounds_per_bag": 1,
            "patience": 1,
            "dropout_chance": 0,
            "drop_fraction": 0,
            "most_dropped": 0,
        }
        if self.max_depth is not None:
            min_values["max_depth"] = 1
        for name, min_value in min_values.items():
            if (value := getattr(self, name)) is None or value < min_value:
                errors.append(f"{name} must be at least {min_value}, not {value}")
        for name in ("learning_rate", "input_fraction", "bag_fraction"):
            if (value := getattr(self, name)) is None or not 0 < value <= 1:
                errors.append(f"{name} must be above 0 and at most 1, not {value}")
        if errors:
            raise ValueError("; ".join(errors))

    @property
    def stops_early(self) -> bool:
        """Whether early stopping applies.

        Only ``gbdt`` models can be truncated, because ``dart`` and ``rf`` reweight earlier trees.
        """
        return self.boosting == "gbdt"

    @property
    def can_stall(self) -> bool:
        """Whether early stopping applies and there are enough rounds for it to trigger."""
        return self.stops_early and self.patience < self.rounds

    @property
    def label(self) -> str:
        """A folder name made of the main settings and a hash of all settings."""
        digest = hashlib.sha256(repr(self).encode()).hexdigest()[:8]
        return f"{self.boosting}-{self.rounds}rounds-{self.folds}folds-seed{self.seed}-{digest}"


@dataclass(frozen=True)
class Intervals:
    """The number of rounds between checkpoints and between learning curve points.

    Neither interval affects the trained trees.
    """

    save: int = 50
    curve: int = 500

    def __post_init__(self) -> None:
        if min(self.save, self.curve) < 1:
            raise ValueError("an interval must be at least one round")
