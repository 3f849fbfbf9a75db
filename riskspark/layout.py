"""Column roles of a statement table, and the names, order and types of its features."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

KEY = "customer_id"

# Statement columns treated as categorical rather than numeric.
CATEGORICAL = (
    "b_30",
    "b_38",
    "d_114",
    "d_116",
    "d_117",
    "d_120",
    "d_126",
    "d_63",
    "d_64",
    "d_66",
    "d_68",
)

# Variable families, keyed by the first letter of the column name.
FAMILIES = {
    "d": "delinquency",
    "s": "spend",
    "p": "payment",
    "b": "balance",
    "r": "risk",
}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOAT_TYPES = ("float", "double")


@dataclass(frozen=True)
class Measure:
    """A numeric or categorical statement column and its SQL type."""

    name: str
    type: str

    @property
    def is_float(self) -> bool:
        """Whether the column is floating point and can therefore hold NaN."""
        return self.type in _FLOAT_TYPES


@dataclass(frozen=True)
class Feature:
    """A statistic computed from a single statement column."""

    source: str
    statistic: str
    type: str
    of_category: bool = False

    @property
    def name(self) -> str:
        """The column name, such as ``p_2_mean``."""
        return f"{self.source}_{self.statistic}"

    @property
    def is_class(self) -> bool:
        """Whether the feature is categorical and must be label-encoded for the model."""
        return self.of_category and self.statistic == "last"

    @property
    def is_float_amount(self) -> bool:
        """Whether this is a numeric float feature, which training rounds to half precision."""
        return self.type == "float" and not self.of_category


@dataclass(frozen=True)
class Layout:
    """The numeric columns, categorical columns and sort keys of a customer's statement history."""

    numeric: tuple[Measure, ...]
    categorical: tuple[Measure, ...]
    order: tuple[str, ...] = ("s_2", "statement_id")

    @classmethod
    def of_statements(
        cls,
        schema: StructType,
        categorical: Collection[str] = CATEGORICAL,
        order: Sequence[str] = ("s_2", "statement_id"),
        ignored: Collection[str] = ("loaded_at",),
    ) -> Layout:
        """Infer the layout from a statement schema. Measures not in ``categorical`` are numeric.

        Names are matched case-insensitively, as in Spark. The first column of ``order`` is the
        statement date; the others are optional tie-breakers.
        """
        schema_cols = {name.lower() for name in schema.names}
        if missing_cols := [
            name for name in (KEY, order[0]) if name.lower() not in schema_cols
        ]:
            raise ValueError(f"the statements lack the columns {missing_cols}")
        order = [name for name in order if name.lower() in schema_cols]
        excluded_cols = {name.lower() for name in (KEY, *order, *ignored)}
        categorical_cols = {name.lower() for name in categorical}
        measures = [
            Measure(field.name, field.dataType.simpleString())
            for field in schema
            if field.name.lower() not in excluded_cols
        ]
        numeric = tuple(m for m in measures if m.name.lower() not in categorical_cols)
        if invalid_cols := [
            m.name for m in numeric if m.type not in _INTEGER_TYPES + _FLOAT_TYPES
        ]:
            raise ValueError(
                f"columns {invalid_cols} are neither categorical nor numbers"
            )
        return cls(
            numeric,
            tuple(m for m in measures if m.name.lower() in categorical_cols),
            tuple(order),
        )

    @classmethod
    def of_features(cls, schema: StructType) -> Layout:
        """Infer the layout from the schema of a stored feature table."""

        def get_source_measures(suffix: str) -> tuple[Measure, ...]:
            names = [
                name.removesuffix(suffix)
                for name in schema.names
                if name.endswith(suffix)
            ]
            return tuple(
                Measure(n, schema[f"{n}_last"].dataType.simpleString()) for n in names
            )

        return cls(get_source_measures("_mean"), get_source_measures("_nunique"))

    @property
    def measures(self) -> tuple[Measure, ...]:
        """The numeric columns followed by the categorical columns."""
        return self.numeric + self.categorical

    @property
    def stored_features(self) -> list[Feature]:
        """The feature table's columns: numeric aggregates, categorical aggregates, lag-1 differences."""
        features = []
        for m in self.numeric:
            value_type = "float" if m.is_float else m.type
            features += [
                Feature(m.name, statistic, "float") for statistic in ("mean", "std")
            ]
            features += [
                Feature(m.name, statistic, value_type)
                for statistic in ("min", "max", "last")
            ]
        for m in self.categorical:
            types = {"count": "int", "last": m.type, "nunique": "int"}
            features += [
                Feature(m.name, s, t, of_category=True) for s, t in types.items()
            ]
        return features + [Feature(m.name, "diff1", "float") for m in self.numeric]

    @property
    def derived_features(self) -> list[Feature]:
        """Features computed at training or scoring time rather than stored."""
        rounded = [
            Feature(m.name, "last_round2", "float") for m in self.numeric if m.is_float
        ]
        return rounded + [
            Feature(m.name, "last_mean_diff", "float") for m in self.numeric
        ]

    @property
    def model_inputs(self) -> list[Feature]:
        """All model features, in feature vector order."""
        return self.stored_features + self.derived_features

    def matching(self, training_layout: Layout) -> Layout:
        """Align column roles and order with ``training_layout``. Raise if any column is missing."""
        types = {m.name.lower(): m.type for m in self.measures}
        if missing_cols := [
            m.name for m in training_layout.measures if m.name.lower() not in types
        ]:
            raise ValueError(f"the statements lack the training columns {missing_cols}")
        numeric, categorical = (
            tuple(Measure(m.name, types[m.name.lower()]) for m in measures)
            for measures in (training_layout.numeric, training_layout.categorical)
        )
        return replace(self, numeric=numeric, categorical=categorical)

    def numeric_only(self) -> Layout:
        """Return the layout without its categorical columns."""
        return replace(self, categorical=())

    def categorical_only(self) -> Layout:
        """Return the layout without its numeric columns."""
        return replace(self, numeric=())

    def needed_for(self, feature_names: Collection[str]) -> Layout:
        """Prune the layout to the source columns of the given features."""
        source_cols = {f.source for f in self.model_inputs if f.name in feature_names}
        return replace(
            self,
            numeric=tuple(m for m in self.numeric if m.name in source_cols),
            categorical=tuple(m for m in self.categorical if m.name in source_cols),
        )
