"""URL filtering with host and path rules, falling back to a gradient-boosted tree classifier.

The model uses lexical features only, so a URL can be classified before its page is fetched.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import nested_literal
from riskspark.llm.expressions import let, null_as_empty
from riskspark.llm.joins import unique_column_name
from riskspark.llm.samples import sample_by_hash
from riskspark.sources.workspace import cached, materialize

ALLOW, BLOCK = "allow", "block"

# Suffix statistics for training URLs are computed out-of-fold to prevent target leakage.
STATISTIC_FOLDS = 5
# Prior weight, in URLs, for smoothing a suffix's block rate towards the global rate.
PRIOR_URLS = 10
TRAINING_ROWS_PER_TASK = 25_000


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the ``host`` (ASCII-lowercased, including port and user) and ``path`` of each ``url``.

    Both are empty if the URL is null or does not contain ``://``.
    """
    host, path = (
        F.regexp_extract(null_as_empty("url"), r"://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": lower_host, "path": path})


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    ``rules`` maps strings such as ``example.com/en/`` to ``allow`` or ``block``. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. Ties in rule length go to
    the longer host. Every URL is checked against every rule, which suits a hand-written policy
    but does not scale to a list of millions of hosts.
    """
    if unknown := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a verdict must be {ALLOW} or {BLOCK}, not {sorted(unknown)}")
    entries = []
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        entries.append(
            {"rule": rule, "verdict": verdict, "host": host, "path": slash + path}
        )
    entries.sort(
        key=lambda entry: (len(entry["rule"]), len(entry["host"])), reverse=True
    )

    def matches_url(entry: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), entry["host"])
        )
        return host_matches & F.col("path").startswith(entry["path"])

    fields = "rule STRING, verdict STRING, host STRING, path STRING"
    best_match = F.get(
        F.filter(nested_literal(entries, f"ARRAY<STRUCT<{fields}>>"), matches_url), 0
    )
    return with_host_and_path(pages).withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""

    def entropy_term(character: Column) -> Column:
        frequency = 1 - F.length(F.replace(text, character)) / F.length(text)
        return let(frequency, lambda p: -p * F.log2(p))

    characters = F.array_distinct(F.split(text, ""))
    total = F.aggregate(
        characters, F.lit(0.0), lambda acc, character: acc + entropy_term(character)
    )
    return F.when(F.length(text) > 0, total).otherwise(0.0)


def lexical_features() -> dict[str, Column]:
    """Return numeric feature expressions over ``url``, ``host`` and ``path``, keyed by name."""
    url = null_as_empty("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "parameters_with_value": count_matches(query, "=[^&]+"),
    }


def _suffixes() -> dict[str, Column]:
    """Return the URL parts to target-encode: TLD, domain, file extension and first directory."""
    return {
        "top_level": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.regexp_extract("path", r"\.([^./]*)$", 1),
        "section": F.regexp_extract("path", "^/([^/]*)/", 1),
    }


def _suffix_keys() -> list[Column]:
    return [F.xxhash64(suffix) for suffix in _suffixes().values()]


def _compute_suffix_statistics(sample: DataFrame) -> DataFrame:
    """Count total and blocked out-of-fold URLs per suffix and fold. The last fold is empty."""
    folds = F.explode(F.sequence(F.lit(0), F.lit(STATISTIC_FOLDS)))
    suffixes = F.posexplode(F.array(*_suffix_keys())).alias("kind_no", "suffix")
    return (
        sample.select(suffixes, "fold", "label")
        .withColumn("left_out", folds)
        .filter("fold != left_out")
        .groupBy("kind_no", "suffix", "left_out")
        .agg(F.count("*").alias("urls"), F.sum("label").alias("blocked"))
    )


def _with_features(
    df: DataFrame,
    statistics: DataFrame,
    block_rate: float,
    fold: Column,
    output_col: str,
) -> DataFrame:
    """Add the feature vector as ``output_col``.

    ``statistics`` is safe to broadcast because the training sample bounds its size.
    """
    features, temp_cols = list(lexical_features().values()), []
    for kind_index, (kind, join_key) in enumerate(
        zip(_suffixes(), _suffix_keys(), strict=True)
    ):
        temp_cols.append(unique_column_name(df, f"_{kind}"))
        stats_col = F.col(temp_cols[-1])
        kind_stats = statistics.filter(F.col("kind_no") == kind_index)
        lookup = F.broadcast(kind_stats.select(F.struct("*").alias(temp_cols[-1])))
        df = df.join(
            lookup,
            [join_key == stats_col["suffix"], fold == stats_col["left_out"]],
            "left",
        )
        n_urls, n_blocked = (
            F.coalesce(stats_col[field], F.lit(0)) for field in ("urls", "blocked")
        )
        smoothed_rate = (n_blocked + PRIOR_URLS * block_rate) / (n_urls + PRIOR_URLS)
        # Round so that the trees cannot identify a fold from a statistic's trailing digits.
        features += [F.round(smoothed_rate, 1), F.round(F.log1p(n_urls))]
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return df.withColumn(output_col, vector).drop(*temp_cols)


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier and its suffix statistics. Without trees, all URLs score ``block_rate``."""

    block_rate: float
    statistics: DataFrame | None = None
    trees: GBTClassificationModel | None = None

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``host``, ``path`` and ``block_score``, the probability that a ``url`` is blocked."""
        df = with_host_and_path(pages)
        if self.trees is None:
            return df.withColumn("block_score", F.lit(self.block_rate))
        features_col = unique_column_name(df, "_features")
        prob_col = unique_column_name(df, "_chances")
        inference_fold = F.lit(STATISTIC_FOLDS)
        df = _with_features(
            df, self.statistics, self.block_rate, inference_fold, features_col
        )
        model = (
            self.trees.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
        )
        scored = model.setPredictionCol("").setRawPredictionCol("").transform(df)
        return scored.withColumn("block_score", vector_to_array(prob_col)[1]).drop(
            features_col, prob_col
        )


def train_url_model(
    labelled: DataFrame,
    sample_urls: int = 200_000,
    n_trees: int = 20,
    max_depth: int = 4,
    seed: int = 42,
) -> UrlModel:
    """Train a classifier on ``url`` and ``verdict``, ignoring rows that are missing either.

    The model is fitted on a hash-based sample of at most ``sample_urls`` distinct rows, so a
    duplicate URL counts once. If only one class is present, the model always predicts it. With no
    labelled rows, it allows every URL.
    """
    valid_df = labelled.filter(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    url_hash = F.xxhash64(F.lit(seed), "url")
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    sampled_urls = sample_by_hash(valid_df.select("url", label), url_hash, sample_urls)
    fold = F.pmod(url_hash, STATISTIC_FOLDS)
    sample = materialize(with_host_and_path(sampled_urls).withColumn("fold", fold))
    sample_size, block_rate = sample.selectExpr(
        "count(*)", "coalesce(avg(label), 0D)"
    ).first()
    if block_rate in (0, 1):
        return UrlModel(block_rate)
    statistics = materialize(_compute_suffix_statistics(sample))
    repartitioned = sample.repartition(sample_size // TRAINING_ROWS_PER_TASK + 1)
    features_df = _with_features(
        repartitioned, statistics, block_rate, F.col("fold"), "features"
    )
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        seed=seed,
        checkpointInterval=-1,
    )
    with cached(features_df.select("features", "label")) as train_df:
        return UrlModel(block_rate, statistics, classifier.fit(train_df))


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url`` by the longest matching rule, falling back to the model.

    Adds ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``. Without a ``model``, one is
    trained on the URLs labelled by the rules, which generalizes the policy to similar URLs. A null
    or malformed URL has an empty host and path and is classified by the model. A score equal to
    ``block_threshold`` is allowed. Classification does not shuffle the rows.

    URLs are never truncated, and duplicate rows get the same verdict. Empty input gives an empty
    result. Other columns pass through unless they share a name with an output column.
    """
    labelled = apply_rules(pages, rules)
    scored = (model or train_url_model(labelled)).score(labelled)
    predicted = F.when(F.col("block_score") > block_threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", predicted))
