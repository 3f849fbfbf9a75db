"""Loading of fold models from a table with one row per tree, and scoring with any number of them."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskspark.functions.scores import sigmoid
from riskspark.functions.sql import nested_literal, aliased_columns
from riskspark.layout import KEY
from riskspark.learning.ensemble import Ensemble
from riskspark.limits import MAX_MODEL_NODES, collect_models
from riskspark.sources.workspace import ScratchTable, materialize

_CHUNK_KEYS = ("model_name", "fold", "chunk")
_CHUNK_LIST_TYPE = "ARRAY<STRUCT<model_name: STRING, fold: INT, chunk: BIGINT>>"


def select_last_fold(trees_df: DataFrame, model_name: str) -> tuple[DataFrame, int]:
    """Return the trees and node count of a model's highest fold. The name must match exactly."""
    model_df = trees_df.filter(F.col("model_name") == model_name)
    node_counts_df = model_df.groupBy("fold").agg(
        *aliased_columns(nodes="sum(size(nodes))")
    )
    if (last_fold := node_counts_df.orderBy(F.desc("fold")).first()) is None:
        raise LookupError(f"there are no saved trees for the model {model_name!r}")
    return model_df.filter(F.col("fold") == last_fold.fold), last_fold.nodes


def load_last_fold(trees_df: DataFrame, model_name: str) -> Ensemble:
    """Load the trees returned by :func:`select_last_fold` as one ensemble.

    Raises ``ValueError`` if the fold exceeds ``MAX_MODEL_NODES``.
    """
    fold_df, num_nodes = select_last_fold(trees_df, model_name)
    if num_nodes > MAX_MODEL_NODES.of(trees_df.sparkSession):
        raise ValueError(
            f"a fold of {model_name!r} is larger than {MAX_MODEL_NODES.key}"
        )
    return Ensemble(fold_df.toArrow().sort_by("tree_id"))


def get_used_features(trees_df: DataFrame, available: Collection[str]) -> set[str]:
    """Return the available features that at least one tree splits on."""
    split_features_df = trees_df.select(F.explode("nodes.feature").alias("feature"))
    is_available = F.array_contains(
        nested_literal(list(available), "ARRAY<STRING>"), F.col("feature")
    )
    return {
        row.feature
        for row in split_features_df.distinct().filter(is_available).collect()
    }


def _group_chunks(chunks: Sequence[Row], max_nodes: int) -> Iterator[list[Row]]:
    group: list[Row] = []
    for chunk in chunks:
        if group and sum(member.nodes for member in group) + chunk.nodes > max_nodes:
            yield group
            group = []
        group.append(chunk)
    yield group


def _load_ensembles(trees_df: DataFrame, group: Sequence[Row]) -> list[Ensemble]:
    chunk_keys = nested_literal([chunk.asDict() for chunk in group], _CHUNK_LIST_TYPE)
    models_df = trees_df.filter(
        F.col("model_name").isin({chunk.model_name for chunk in group})
    )
    table = models_df.filter(
        F.array_contains(chunk_keys, F.struct(*_CHUNK_KEYS))
    ).toArrow()
    name, fold, chunk_no = map(pc.field, _CHUNK_KEYS)
    predicates = [
        (name == c.model_name) & (fold == c.fold) & (chunk_no == c.chunk) for c in group
    ]
    return [
        Ensemble(table.filter(predicate).sort_by("tree_id")) for predicate in predicates
    ]


def score_all_folds(
    features_df: DataFrame,
    feature_exprs: Mapping[str, str],
    trees_df: DataFrame,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one ``prediction`` per feature row for each ``model_name`` and ``fold`` in ``trees_df``.

    About ``MAX_MODEL_NODES`` nodes are held in memory at a time. Above that limit, the features are
    materialized once, and each group of trees is loaded, scored, written out and released in turn.
    A fold that exceeds the limit on its own is scored in chunks, whose margins are summed.
    """
    max_nodes = MAX_MODEL_NODES.of(trees_df.sparkSession)
    cumulative_nodes = "sum(size(nodes)) OVER (PARTITION BY model_name, fold ORDER BY round_no, tree_id)"
    trees_df = trees_df.selectExpr(
        "*", f"({cumulative_nodes} - 1) DIV {max_nodes} AS chunk"
    )
    chunks = collect_models(
        trees_df.groupBy(*_CHUNK_KEYS).agg(*aliased_columns(nodes="sum(size(nodes))"))
    )

    def score_group(group: Sequence[Row], df: DataFrame) -> DataFrame:
        chunk_keys = nested_literal(
            [chunk.asDict() for chunk in group], _CHUNK_LIST_TYPE
        )
        margins = F.array(
            *[model.margin(feature_exprs) for model in _load_ensembles(trees_df, group)]
        )
        return (
            df.select(
                KEY, *keep_cols, F.posexplode(margins).alias("position", "margin")
            )
            .withColumn("model", chunk_keys[F.col("position")])
            .select("model.model_name", "model.fold", KEY, *keep_cols, "margin")
        )

    groups = list(_group_chunks(chunks, max_nodes))
    columns = ["model_name", "fold", KEY, *keep_cols]
    if len(groups) == 1:
        margins_df = score_group(groups[0], features_df)
    else:
        scratch = ScratchTable(features_df)
        margins_df = reduce(
            DataFrame.union, [materialize(score_group(g, scratch.rows)) for g in groups]
        )
        scratch.discard()
    if any(chunk.chunk for chunk in chunks):
        margins_df = margins_df.groupBy(*columns).agg(
            *aliased_columns(margin="sum(margin)")
        )
    return margins_df.selectExpr(*columns, f"{sigmoid('margin')} AS prediction")
