"""Tests for split search, tree growth and tree traversal against brute-force references."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskspark.learning.ensemble import NO_LEAF, Ensemble
from riskspark.learning.fold_model import TREES_SCHEMA
from riskspark.learning.passes import GRADIENT_GRID, GradientBlock, round_to_grid
from riskspark.learning.saved_models import load_last_fold
from riskspark.learning.settings import Settings
from riskspark.learning.tally import HistogramAccumulator, as_records
from riskspark.learning.tree import GrowingTree, find_best_split
from riskspark.sources.tables import read_table

NUM_BINS = 6


def make_random_rows(seed, size=400, num_features=3):
    rng = np.random.default_rng(seed)
    bins = rng.integers(NUM_BINS, size=(size, num_features), dtype=np.uint8)
    effect = rng.normal(size=(num_features, NUM_BINS))[
        np.arange(num_features), bins
    ].sum(axis=1)
    return bins, np.stack(
        [effect + rng.normal(size=size), np.full(size, 0.25), np.ones(size)]
    )


def histogram(bins, stats):
    return np.array(
        [[np.bincount(column, s, NUM_BINS) for column in bins.T] for s in stats]
    )


def compute_split_gain(left_mask, stats, settings):
    child_sums = [stats[:, left_mask].sum(axis=1), stats[:, ~left_mask].sum(axis=1)]
    if min(n for _, _, n in child_sums) < settings.min_leaf_rows:
        return -np.inf
    left, right, parent = (
        g * g / (h + settings.l2) for g, h, _ in [*child_sums, stats.sum(axis=1)]
    )
    return left + right - parent


def find_best_threshold(bins, stats, settings):
    """Return the best gain and its left mask over all thresholds and missing-value directions."""
    masks = [
        np.where(column == 0, missing_left, column <= threshold)
        for column in bins.T
        for threshold in range(1, NUM_BINS)
        for missing_left in (False, True)
    ]
    return max(
        ((compute_split_gain(mask, stats, settings), mask) for mask in masks),
        key=lambda x: x[0],
    )


def grow_tree(bins, stats, settings):
    """Grow a tree, computing only the leaf histograms that GrowingTree requests."""
    features = np.arange(bins.shape[1])
    builder = GrowingTree(
        features, np.full(len(features), NUM_BINS), features < 0, settings
    )
    while builder.open_leaves:
        leaf_ids = builder.tree.leaves(bins, np.arange(len(bins)))
        masks = {leaf: leaf_ids == leaf for leaf in builder.leaves_to_fill()}
        assert list(masks) == [0] or sum(map(np.sum, masks.values())) <= len(bins) / 2
        histograms = {
            leaf: histogram(bins[mask], stats[:, mask]) for leaf, mask in masks.items()
        }
        builder.examine(
            {leaf: hist.reshape(3, -1) for leaf, hist in histograms.items()}
        )
    return builder.tree


@pytest.mark.parametrize("seed", range(8))
def test_level_wise_growth_matches_best_first_tree(seed):
    bins, stats = make_random_rows(seed)
    settings = Settings(max_leaves=3 + 2 * seed, min_leaf_rows=15)

    leaves = [np.arange(len(bins))]
    while len(leaves) < settings.max_leaves:
        splits = [
            find_best_threshold(bins[rows], stats[:, rows], settings) for rows in leaves
        ]
        best_idx = max(range(len(leaves)), key=lambda i: splits[i][0])
        if splits[best_idx][0] <= 0:
            break
        rows, left_mask = leaves.pop(best_idx), splits[best_idx][1]
        leaves += [rows[left_mask], rows[~left_mask]]

    tree = grow_tree(bins, stats, settings)
    leaf_ids = tree.leaves(bins, np.arange(len(bins)))

    actual_leaves = {tuple(np.flatnonzero(leaf_ids == leaf)) for leaf in set(leaf_ids)}
    assert actual_leaves == set(map(tuple, leaves))
    for rows in leaves:
        gradient, hessian, _ = stats[:, rows].sum(axis=1)
        assert tree.value[leaf_ids[rows[0]]] == pytest.approx(-gradient / (hessian + 2))


@pytest.mark.parametrize("most_bytes", [0, 2**20])
def test_partial_accumulators_of_any_size_merge_to_exact_histogram(most_bytes):
    bins, stats = make_random_rows(0)
    stats[0] = round_to_grid(np.tanh(stats[0]), GRADIENT_GRID)
    offsets = np.arange(bins.shape[1] + 1) * NUM_BINS
    total = HistogramAccumulator(offsets, bins.dtype, most_bytes)
    buffered_counts = []
    for records in np.split(
        as_records(GradientBlock(0, bins, stats[:2])), [1, 4, 50, 398]
    ):
        partial = HistogramAccumulator(offsets, bins.dtype, most_bytes)
        for record in records:
            partial.add(record.tobytes())
        total.add(*partial.written())
        buffered_counts.append(len(partial.written()[0]) // records.itemsize)
    assert buffered_counts == ([1, 3, 0, 0, 2] if most_bytes else [0] * 5)
    np.testing.assert_array_equal(
        total.histogram(), histogram(bins, stats).reshape(3, -1)
    )


def test_tree_depth_is_unlimited_by_default():
    group = np.repeat(np.arange(30), 40)
    bins = (1 + (group[:, None] == np.arange(30))).astype(np.uint8)
    stats = np.stack([(-1.0) ** group * (group + 1), *np.ones((2, len(group)))])
    assert grow_tree(bins, stats, Settings()).depth > 20
    assert grow_tree(bins, stats, Settings(max_depth=4)).depth == 4


def test_categorical_split_is_independent_of_code_order():
    bins = np.tile(np.arange(1, NUM_BINS, dtype=np.uint8), 40)[:, None]
    stats = np.stack(
        [np.array([0, -2, 3, -1, 2, -3])[bins[:, 0]], *np.ones((2, len(bins)))]
    )
    split = find_best_split(histogram(bins, stats), np.array([True]), Settings())
    subsets = [
        subset
        for size in range(1, 5)
        for subset in combinations(range(1, NUM_BINS), size)
    ]
    best_gain = max(
        compute_split_gain(np.isin(bins[:, 0], subset), stats, Settings())
        for subset in subsets
    )
    assert split[0] == pytest.approx(best_gain)
    assert np.flatnonzero(split[-NUM_BINS:]).tolist() == [1, 3, 5]


def make_split_node(feature, left, right, **condition):
    return {"feature": feature, "left_node": left, "right_node": right, **condition}


def test_traversal_without_leaf_value_contributes_zero_to_margin(spark):
    leaf_1 = {"leaf_value": 1.0}
    leaf_10 = {"leaf_value": 10.0}
    trees = {
        "leaves the list": [make_split_node("x", 1, 9, threshold=0.0), leaf_1],
        "has no child": [make_split_node("x", None, 1, threshold=0.0), leaf_10],
        "runs in a circle": [
            make_split_node("x", 1, 1, threshold=0.0),
            make_split_node("x", 0, -1, threshold=0.0),
        ],
        "is empty": [],
        "ends at a null": [make_split_node("x", 1, 2, threshold=0.0), None, {}],
        "compares text": [
            make_split_node("text", 1, 2, threshold=20.0, missing_left=True),
            leaf_1,
            leaf_10,
        ],
    }
    rows = [
        {"round_no": i, "weight": 2.0, "nodes": nodes}
        for i, nodes in enumerate(trees.values())
    ]
    model = Ensemble(pa.Table.from_pylist(rows, TREES_SCHEMA))
    feature_exprs = {"x": "x", "text": "text"}
    features_df = spark.createDataFrame(
        [(0.0, "10"), (0.5, "KA")], "x double, text string"
    )
    assert features_df.select(
        model.margin(feature_exprs), model.leaves(feature_exprs)
    ).collect() == [
        (4.0, [1, NO_LEAF, NO_LEAF, NO_LEAF, 1, 1]),
        (40.0, [NO_LEAF, 1, NO_LEAF, NO_LEAF, 2, 2]),
    ]


def test_loading_model_without_saved_trees_raises(spark, odd_dir):
    with pytest.raises(LookupError, match="no saved trees for the model 'DART_MAIN'"):
        load_last_fold(read_table(spark, odd_dir, "saved_trees"), "DART_MAIN")


@pytest.mark.parametrize(
    "wrong",
    [{"boosting": "Dart"}, {"folds": 1}, {"rounds": None}, {"bag_fraction": 0}],
    ids=str,
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
