"""Model explanations: column ablation, Shapley values by family and half-precision sensitivity."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.scores import sigmoid
from riskspark.functions.sql import array_of
from riskspark.layout import FAMILIES, KEY, Layout
from riskspark.learning.ensemble import Ensemble
from riskspark.operators.features import feature_exprs
from riskspark.operators.long_form import reindex_by_column, replace_index_with_name
from riskspark.operators.metrics import ranking_metrics
from riskspark.sources.workspace import materialize

BASELINE = "none"


def evaluate_column_ablation(
    labelled_df: DataFrame, layout: Layout, model: Ensemble
) -> DataFrame:
    """Evaluate the model on labelled feature rows with each statement column nulled in turn.

    ``labelled_df`` only needs the features that the model uses.
    """
    columns = [BASELINE, *(m.name for m in layout.measures)]
    ablations = [
        {f.name for f in layout.model_inputs if f.source == name} for name in columns
    ]
    margins = model.margins_without(feature_exprs(layout), ablations)
    scored_df = materialize(labelled_df.select(KEY, "target", margins.alias("margins")))
    predictions = scored_df.selectExpr(
        KEY,
        "target",
        f"{sigmoid('margins[0]')} AS baseline",
        "posexplode(margins) AS (variant, m)",
    ).selectExpr("*", f"{sigmoid('m')} AS prediction")
    metrics_df = ranking_metrics(
        predictions,
        ["variant"],
        group_rows=scored_df.count(),
        mean_shift="avg(abs(prediction - baseline))",
    )
    return reindex_by_column(metrics_df, columns, "variant").select(
        "column_name", "risk_score", "log_loss", "mean_shift"
    )


def _shapley_value_sql(player: int, num_players: int) -> str:
    """Return SQL for a player's Shapley value, given coalition values in ``worth`` by bitmask."""
    player_bit = 1 << player
    return " + ".join(
        f"(worth[{coalition | player_bit}] - worth[{coalition}]) / {num_players * comb(num_players - 1, coalition.bit_count())}"
        for coalition in range(2**num_players)
        if not coalition & player_bit
    )


def compute_family_contributions(
    features: DataFrame, layout: Layout, model: Ensemble
) -> DataFrame:
    """Attribute each customer's margin to the variable families using exact Shapley values."""
    families = list(FAMILIES)
    coalitions = [
        {family for bit, family in enumerate(families) if bitmask >> bit & 1}
        for bitmask in range(2 ** len(families))
    ]
    excluded_features = [
        {
            name
            for name in model.features
            if name[:1].lower() in FAMILIES.keys() - coalition
        }
        for coalition in coalitions
    ]
    coalition_margins = model.margins_without(feature_exprs(layout), excluded_features)
    shapley_values = array_of(
        [_shapley_value_sql(i, len(families)) for i in range(len(families))], "DOUBLE"
    )
    contributions = (
        features.select(KEY, coalition_margins.alias("worth"))
        .selectExpr("*", "element_at(worth, -1) AS margin", "worth[0] AS base_margin")
        .selectExpr("*", f"posexplode({shapley_values}) AS (position, contribution)")
        .select(KEY, "position", "contribution", "margin", "base_margin")
    )
    return replace_index_with_name(contributions, families, "position", "family")


def compare_half_precision_predictions(
    features: DataFrame, layout: Layout, model: Ensemble
) -> DataFrame:
    """Predict from full- and half-precision inputs and count the trees whose leaf differs."""
    full_exprs = feature_exprs(layout)
    half_exprs = feature_exprs(layout, half=True)
    leaf_changed = F.zip_with(
        model.leaves(full_exprs), model.leaves(half_exprs), lambda a, b: a != b
    )
    return features.select(
        KEY,
        model.probability(full_exprs).alias("prediction"),
        model.probability(half_exprs).alias("half_prediction"),
        F.size(F.array_remove(leaf_changed, False)).alias("trees_changed"),
    )
