"""Model inputs: one array of doubles per customer, with the input names in its metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numeric import half_precision
from riskspark.functions.sql import array_of
from riskspark.layout import KEY, Layout
from riskspark.operators.encoding import CategoryCodes
from riskspark.operators.features import feature_expr


@dataclass(frozen=True)
class InputNames:
    """The ordered names of a model's inputs, and the subset that is categorical."""

    names: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of_layout(cls, layout: Layout) -> InputNames:
        """Return the names of all model inputs defined by ``layout``."""
        inputs = layout.model_inputs
        return cls(
            tuple(f.name for f in inputs), tuple(f.name for f in inputs if f.is_class)
        )

    @classmethod
    def of_matrix(cls, matrix: DataFrame) -> InputNames:
        """Read the names from the column metadata of a :func:`build_input_matrix` result."""
        return cls.from_json(matrix.schema["inputs"].metadata)

    @classmethod
    def from_json(cls, data: dict[str, list[str]]) -> InputNames:
        """Deserialize the output of :meth:`to_json`."""
        return cls(tuple(data["names"]), tuple(data["categorical"]))

    def to_json(self) -> dict[str, list[str]]:
        """Return a JSON-serializable dict for column metadata and model files."""
        return {"names": list(self.names), "categorical": list(self.categorical)}


def build_input_matrix(
    features: DataFrame,
    codes: CategoryCodes,
    input_names: InputNames | None = None,
    half: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assemble encoded, stored and derived features into an array, optionally at half precision.

    ``features`` has one row per customer. Inputs are selected by name, regardless of column order,
    and default to all inputs inferred from the feature schema. Nulls are preserved. The result has
    the key, ``inputs``, the ``unseen_columns`` count and the ``keep`` columns.
    """
    layout = Layout.of_features(features.schema)
    input_names = input_names or InputNames.of_layout(layout)
    missing_cols = {f.name for f in layout.stored_features} - set(features.columns)
    available_inputs = {
        f.name: f for f in layout.model_inputs if f.name not in missing_cols
    }
    if missing_inputs := [
        name for name in input_names.names if name not in available_inputs
    ]:
        raise ValueError(f"the features lack the model inputs {missing_inputs}")

    selected_inputs = [available_inputs[name] for name in input_names.names]
    code_exprs = {m.name: f"codes[{i}]" for i, m in enumerate(layout.categorical)}
    input_exprs = [
        code_exprs[f.source] if f.is_class else feature_expr(f) for f in selected_inputs
    ]
    inputs_sql = array_of(input_exprs, "DOUBLE")
    if half:
        float_mask_sql = array_of(
            [str(f.is_float_amount) for f in selected_inputs], "BOOLEAN"
        )
        rounding_sql = f"(x, is_float) -> IF(is_float, {half_precision('x')}, x)"
        inputs_sql = f"zip_with({inputs_sql}, {float_mask_sql}, {rounding_sql})"
    return codes.encode(features, layout).select(
        KEY,
        F.expr(inputs_sql).alias("inputs", metadata=input_names.to_json()),
        F.expr("size(codes) - size(array_compact(codes)) AS unseen_columns"),
        *keep,
    )
