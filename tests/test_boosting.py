"""Test the trainer's numerical correctness, determinism across cluster configs and checkpoint recovery."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from riskspark import limits
from riskspark.learning import boosting
from riskspark.learning.boosting import Booster, train
from riskspark.learning.cross_validation import Run, cross_validate, train_runs
from riskspark.learning.fold_model import FoldModel, score_customers
from riskspark.learning.growth import TreeGrower
from riskspark.learning.settings import Intervals, Settings
from riskspark.learning.training_set import TrainingSet
from riskspark.operators.labels import deduplicate_training_rows
from riskspark.plans.features import store_training_features
from riskspark.sources.feature_store import FeatureStore
from riskspark.sources.files import Folder
from tests import brute_force
from tests.support import (
    assert_tables_equal,
    collected_sizes,
    collect_sorted_rows,
    create_session_with_config,
)

FAST_SETTINGS = Settings(
    "dart",
    rounds=6,
    learning_rate=0.03,
    min_leaf_rows=5,
    max_leaves=5,
    max_depth=3,
    rounds_per_bag=2,
    dropout_chance=0.8,
    drop_fraction=0.5,
)
FREQUENT_SAVE_INTERVALS = Intervals(save=3)


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory):
    store = FeatureStore(Folder(spark, str(tmp_path_factory.mktemp("store"))))
    store_training_features(spark, odd_dir, store)
    return store


@pytest.fixture(scope="module")
def data(store):
    return TrainingSet.prepare(
        store.load("train"), store.codes_folder, FAST_SETTINGS.seed
    )


@pytest.fixture(scope="module")
def straight(data, store):
    return cross_validate(data, FAST_SETTINGS, store.folder / "straight")


def make_booster(data, settings, fold=0):
    feature_indices = range(len(data.binning.inputs.names))
    return Booster(
        settings, fold, data.starting_margin(settings.folds, fold), feature_indices
    )


def rebind_to_session(session, data):
    """Copy the training set to another session so that the session's configured limits apply."""
    return replace(
        data, rows=session.createDataFrame(data.rows.toArrow()).repartition(data.tasks)
    )


def test_single_stump_has_expected_leaf_values(spark, folder):
    constant_cols = [
        f"FLOAT(0) AS x_{s}" for s in ("mean", "std", "min", "last", "diff1")
    ]
    features_df = spark.range(16).selectExpr(
        "id AS customer_id",
        *constant_cols,
        "FLOAT(id DIV 8) AS x_max",
        "INT(id DIV 8) AS target",
    )
    settings = Settings(
        "gbdt", rounds=1, min_leaf_rows=1, input_fraction=1, bag_fraction=1
    )
    run = cross_validate(
        TrainingSet.prepare(features_df, folder / "codes", 42), settings, folder
    )
    predictions = dict(
        collect_sorted_rows(run.out_of_fold.select("target", "prediction"))
    )
    assert predictions == pytest.approx({0: 0.4983333395, 1: 0.5016666605}, abs=1e-10)


def test_leaf_values_equal_newton_step_on_exact_margins(data):
    boosters = [
        make_booster(data, replace(FAST_SETTINGS, boosting=kind))
        for kind in ("gbdt", "dart", "rf")
    ]
    train(data, boosters)
    for booster in boosters:
        bag_cols = [
            f"{booster.bag(round_no)} AS bag_{round_no}" for round_no in range(1, 7)
        ]
        train_pdf = (
            data.rows.where("seat % 2 != 0")
            .selectExpr("bins", "target", *bag_cols)
            .toPandas()
        )
        bins = np.array([np.frombuffer(row, np.uint8) for row in train_pdf.bins])
        assert brute_force.sigmoid(booster.start) == pytest.approx(
            train_pdf.target.mean()
        )

        replayed = make_booster(data, booster.settings)
        tree_outputs = np.zeros((0, len(train_pdf)))
        for round_no, tree in enumerate(booster.trees, start=1):
            p = brute_force.sigmoid(
                booster.start + replayed.learning_weights() @ tree_outputs
            )
            leaf_ids = tree.leaves(bins, np.arange(len(train_pdf)))
            assert 2 <= len(set(leaf_ids)) <= FAST_SETTINGS.max_leaves
            for leaf in set(leaf_ids):
                leaf_mask = (leaf_ids == leaf) & train_pdf[f"bag_{round_no}"]
                newton_step = -(p - train_pdf.target)[leaf_mask].sum() / (
                    (p * (1 - p))[leaf_mask].sum() + FAST_SETTINGS.l2
                )
                assert leaf_mask.sum() >= FAST_SETTINGS.min_leaf_rows
                assert tree.value[leaf] == pytest.approx(newton_step, abs=1e-5)
            replayed.add(tree)
            tree_outputs = np.vstack([tree_outputs, tree.value[leaf_ids]])


def test_dropout_applies_to_half_of_rounds_and_normalizes_weights():
    booster = Booster(Settings("dart"), 0, 0.0, [0])
    dropped_counts = []
    for _ in range(1_000):
        prev_weights = booster.weights.copy()
        dropped = booster.learning_weights() == 0
        booster.add(None)
        k = dropped.sum()
        np.testing.assert_allclose(
            booster.weights,
            [
                *np.where(dropped, prev_weights * k / (k + 1), prev_weights),
                0.01 / (k + 1),
            ],
        )
        dropped_counts.append(k)
    assert max(dropped_counts) == 50 and 430 < np.count_nonzero(dropped_counts) < 550
    assert np.mean([k for k in dropped_counts[150:250] if k]) == pytest.approx(
        20, abs=3
    )


def test_dart_without_dropout_matches_gbdt(data):
    gbdt, dart = (
        make_booster(data, replace(FAST_SETTINGS, boosting=b, dropout_chance=0))
        for b in ("gbdt", "dart")
    )
    train(data, [gbdt, dart])
    np.testing.assert_equal(dart.trees, gbdt.trees)
    np.testing.assert_array_equal(dart.weights, gbdt.weights)


def test_model_is_independent_of_partitioning_batching_and_aggregation_strategy(
    cramped_spark, store, straight, tmp_path
):
    features_df = (
        FeatureStore(Folder(cramped_spark, store.folder.path))
        .load("train")
        .repartition(5)
    )
    folder = Folder(cramped_spark, str(tmp_path))
    data = TrainingSet.prepare(features_df, folder / "codes", FAST_SETTINGS.seed)
    repartitioned = replace(data, rows=data.rows.repartition(3), tasks=3)
    run = cross_validate(repartitioned, FAST_SETTINGS, folder)
    assert collect_sorted_rows(run.out_of_fold) == collect_sorted_rows(
        straight.out_of_fold
    )


def test_forest_too_large_to_broadcast_is_evaluated_from_stored_margins(
    cramped_spark, data
):
    forest_settings = replace(FAST_SETTINGS, boosting="rf", rounds=12, max_depth=1)
    curves = []
    for training_set in (data, rebind_to_session(cramped_spark, data)):
        booster = replace(
            make_booster(training_set, forest_settings), intervals=Intervals(curve=8)
        )
        train(training_set, [booster])
        curves.append(booster.ratings)
    assert [metrics["round_no"] for metrics in curves[0]] == [8, 12]
    assert curves[1] == [pytest.approx(metrics, abs=1e-12) for metrics in curves[0]]


def test_cache_eviction_before_every_pass_gives_identical_predictions(
    spark, data, straight, folder, monkeypatch
):
    original_add_up = TreeGrower._add_up
    evicted_rdd_ids = []
    data = rebind_to_session(
        create_session_with_config(spark, {limits.MAX_GATHERED_ROWS.key: 0}), data
    )

    def evict_then_aggregate(*args):
        block_manager_master = spark._jsc.sc().env().blockManager().master()
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            block_manager_master.removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return original_add_up(*args)

    monkeypatch.setattr(TreeGrower, "_add_up", evict_then_aggregate)
    assert collect_sorted_rows(
        cross_validate(data, FAST_SETTINGS, folder).out_of_fold
    ) == collect_sorted_rows(straight.out_of_fold)
    assert len(evicted_rdd_ids) >= FAST_SETTINGS.rounds


def test_validation_labels_do_not_leak_into_fold_model(data):
    flipped_df = data.rows.selectExpr(
        "* EXCEPT (target)", "IF(seat % 2 = 0, 1 - target, target) AS target"
    )
    baseline_booster = make_booster(data, FAST_SETTINGS)
    flipped_booster = make_booster(data, FAST_SETTINGS)
    train(data, [baseline_booster])
    train(replace(data, rows=flipped_df), [flipped_booster])
    np.testing.assert_equal(flipped_booster.trees, baseline_booster.trees)


def test_saved_models_reproduce_out_of_fold_predictions(store, straight):
    customers_df = deduplicate_training_rows(store.load("train"))
    for model in straight.load_models("mean"):
        expected_df = straight.out_of_fold.where(f"fold = {model.fold}").drop(
            "target", "fold"
        )
        scored_df = score_customers([model], customers_df, half=True).drop("status")
        assert_tables_equal(
            scored_df.join(expected_df, "customer_id", "left_semi"), expected_df
        )


def test_reports_per_fold_and_pooled_risk_scores(straight):
    oof_pdf = straight.out_of_fold.toPandas()
    assert straight.risk_score == pytest.approx(brute_force.risk_score(oof_pdf))
    assert straight.fold_scores == pytest.approx(
        [brute_force.risk_score(g) for _, g in oof_pdf.groupby("fold")]
    )


def test_restart_skips_partial_checkpoint_and_gives_identical_predictions(
    data, straight, folder
):
    paused = Run(data, FAST_SETTINGS, folder, intervals=FREQUENT_SAVE_INTERVALS)
    train_runs(data, [paused], pause_at={1: 3})
    with pytest.raises(RuntimeError, match="rounds left"):
        paused.finish()
    checkpoint_dir = Path(folder.path, "progress", "fold-1")
    (checkpoint_dir / "from-round-0000004-0.npz").write_bytes(
        next(checkpoint_dir.glob("*.npz")).read_bytes()[:200]
    )

    restarted = Run(data, FAST_SETTINGS, folder)
    train_runs(data, [restarted])
    finished = restarted.finish()
    assert restarted.rounds_trained == [0, 3]
    assert collect_sorted_rows(finished.out_of_fold) == collect_sorted_rows(
        straight.out_of_fold
    )

    rerun = Run(data, FAST_SETTINGS, folder)
    assert rerun.finish().oof_path == finished.oof_path and rerun.rounds_trained == [
        0,
        0,
    ]


def test_restart_retrains_rounds_from_truncated_checkpoint(data, straight, folder):
    train_runs(
        data, [Run(data, FAST_SETTINGS, folder, intervals=FREQUENT_SAVE_INTERVALS)]
    )
    last_checkpoint = max(Path(folder.path, "progress", "fold-0").glob("from-*.npz"))
    last_checkpoint.write_bytes(last_checkpoint.read_bytes()[:700])

    restarted = Run(data, FAST_SETTINGS, folder)
    train_runs(data, [restarted])
    assert restarted.rounds_trained == [3, 0]
    assert collect_sorted_rows(restarted.finish().out_of_fold) == collect_sorted_rows(
        straight.out_of_fold
    )


def test_restart_rejects_different_settings_or_data(data, straight):
    with pytest.raises(ValueError, match="other settings"):
        Run(data, replace(FAST_SETTINGS, l2=3), straight.folder)
    with pytest.raises(ValueError, match="other data"):
        Run(replace(data, fingerprint="another"), FAST_SETTINGS, straight.folder)


@pytest.mark.parametrize(
    "lost", ["model.json", "trees.parquet", "codes/entries.parquet"]
)
def test_load_rejects_incomplete_model_folder(straight, folder, lost):
    straight.load_models()[0].save(folder, "copy")
    assert FoldModel.load(folder / "copy").settings == FAST_SETTINGS
    Path(folder.path, "copy", lost).unlink()
    with pytest.raises(FileNotFoundError, match="no complete model"):
        FoldModel.load(folder / "copy")


@pytest.fixture(scope="module")
def sample_data(spark, sample_dir, tmp_path_factory):
    store = FeatureStore(Folder(spark, str(tmp_path_factory.mktemp("sample"))))
    features_df = store_training_features(spark, sample_dir, store)
    return TrainingSet.prepare(features_df, store.codes_folder, Settings.seed)


def brute_force_best_gain(bins, is_categorical, gradient, hessian, settings):
    """Return the highest gain of any valid split, found by sorting the rows by each feature."""

    def leaf_score(g, h):
        return g * g / (h + settings.l2)

    best_gain = 0.0
    totals = (gradient.sum(), hessian.sum())
    for column, categorical in zip(bins.T.astype(int), is_categorical, strict=True):
        if categorical:
            g, h, n = (
                np.bincount(column, weights) for weights in (gradient, hessian, None)
            )
            rank = (
                np.where(n >= 10, g / (h + 10), np.inf).argsort(kind="stable").argsort()
            )
            sort_keys = [np.where(n[column] >= 10, rank[column], len(rank))]
        else:
            sort_keys = [column, np.where(column == 0, column.max() + 1, column)]
        for keys in sort_keys:
            order = keys.argsort()
            split_points = np.flatnonzero(np.diff(keys[order]))
            split_points = split_points[
                np.minimum(split_points + 1, len(keys) - split_points - 1)
                >= settings.min_leaf_rows
            ]
            g, h = (
                gradient[order].cumsum()[split_points],
                hessian[order].cumsum()[split_points],
            )
            gains = (
                leaf_score(g, h)
                + leaf_score(totals[0] - g, totals[1] - h)
                - leaf_score(*totals)
            )
            best_gain = gains.max(initial=best_gain)
    return best_gain


@pytest.fixture(scope="module")
def default_boosters(sample_data):
    boosters = [
        make_booster(sample_data, Settings(kind, rounds=16))
        for kind in ("gbdt", "dart")
    ]
    train(sample_data, boosters)
    return boosters


def test_splits_maximize_gain_on_current_round_gradients(sample_data, default_boosters):
    for booster in default_boosters:
        bag_cols = [
            f"{booster.bag(round_no)} AS bag_{round_no}" for round_no in range(1, 17)
        ]
        train_pdf = (
            sample_data.rows.where("seat % 2 != 0")
            .selectExpr("*", *bag_cols)
            .toPandas()
        )
        bins = np.array([np.frombuffer(row, np.uint8) for row in train_pdf.bins])
        replayed = make_booster(sample_data, booster.settings)
        tree_outputs = np.zeros((0, len(train_pdf)))
        for round_no, tree in enumerate(booster.trees, start=1):
            p = brute_force.sigmoid(
                booster.start + replayed.learning_weights() @ tree_outputs
            )
            gradient = p - train_pdf.target.to_numpy()
            feature_indices = booster.sampled_inputs(round_no)
            node_masks = {0: train_pdf[f"bag_{round_no}"].to_numpy()}
            for node, left in enumerate(tree.left):
                mask = node_masks[node]
                is_categorical = sample_data.binning.is_categorical[feature_indices]
                grad_hess = gradient[mask], (p * (1 - p))[mask]
                gain = brute_force_best_gain(
                    bins[mask][:, feature_indices],
                    is_categorical,
                    *grad_hess,
                    booster.settings,
                )
                assert tree.gain[node] == pytest.approx(gain, abs=1e-3)
                if left != node:
                    goes_left = tree.goes_left(node, 255)[bins[:, tree.input_no[node]]]
                    node_masks[left], node_masks[left + 1] = (
                        mask & goes_left,
                        mask & ~goes_left,
                    )
            replayed.add(tree)
            tree_outputs = np.vstack(
                [tree_outputs, tree.value[tree.leaves(bins, np.arange(len(train_pdf)))]]
            )
    assert len(set(default_boosters[1].weights)) > 1


def test_early_stopping_and_intervals_do_not_change_trees(
    sample_data, default_boosters
):
    gbdt, dart = default_boosters
    early_stopping_booster = make_booster(
        sample_data, replace(gbdt.settings, patience=3)
    )
    custom_interval_booster = replace(
        make_booster(sample_data, dart.settings), intervals=Intervals(3, 7)
    )
    train(sample_data, [early_stopping_booster, custom_interval_booster])
    assert len(early_stopping_booster.trees) > 3
    np.testing.assert_equal(
        early_stopping_booster.trees, gbdt.trees[: len(early_stopping_booster.trees)]
    )
    np.testing.assert_equal(custom_interval_booster.trees, dart.trees)


def test_histograms_and_gathered_rows_produce_identical_trees(spark, sample_data):
    settings = Settings("dart", rounds=2, min_leaf_rows=4, max_leaves=30)
    booster_sets = []
    for max_rows in (0, 150, 10_000):
        data = rebind_to_session(
            create_session_with_config(spark, {limits.MAX_GATHERED_ROWS.key: max_rows}),
            sample_data,
        )
        booster_sets.append([make_booster(data, settings, fold) for fold in (0, 1)])
        train(data, booster_sets[-1])
        np.testing.assert_equal(
            [b.trees for b in booster_sets[-1]], [b.trees for b in booster_sets[0]]
        )


def test_driver_collects_splits_but_not_histograms(spark, sample_data):
    data = rebind_to_session(
        create_session_with_config(spark, {limits.MAX_GATHERED_ROWS.key: 0}),
        sample_data,
    )
    settings = Settings(rounds=1, min_leaf_rows=4, max_leaves=8)
    boosters = [
        make_booster(data, replace(settings, boosting=b))
        for b in ("gbdt", "dart", "rf")
    ]
    with collected_sizes(spark) as sizes:
        train(data, boosters)
    num_nodes = sum(len(booster.trees[0].value) for booster in boosters)
    assert num_nodes == 3 * 15 and 0 < sum(sizes) < 500 * num_nodes


def test_margins_are_materialized_infrequently(data, monkeypatch):
    writes = []
    scratch_table_cls = boosting.ScratchTable
    monkeypatch.setattr(
        boosting, "ScratchTable", lambda df: writes.append(1) or scratch_table_cls(df)
    )
    train(
        data,
        [make_booster(data, Settings(kind, rounds=100)) for kind in ("gbdt", "dart")],
    )
    assert 1 <= len(writes) <= 6


def test_distinguishes_rare_categories_in_high_cardinality_column(spark, folder):
    # Categories below 100 are frequent but uninformative; the 200 rarer ones determine the label.
    category_expr = "INT(IF(id < 12000, id % 100, 100 + id % 200))"
    label_expr = f"INT(IF(id < 12000, id DIV 100 % 2, {category_expr} % 2))"
    count_cols = ["1 AS b_30_count", "1 AS b_30_nunique"]
    features_df = spark.range(24_000).selectExpr(
        "id AS customer_id",
        f"{category_expr} AS b_30_last",
        *count_cols,
        f"{label_expr} AS target",
    )
    settings = Settings(
        "gbdt", rounds=1, learning_rate=1, input_fraction=1, bag_fraction=1
    )
    run = cross_validate(
        TrainingSet.prepare(features_df, folder / "codes", 42), settings, folder
    )
    scored_df = score_customers(run.load_models(), features_df).join(
        features_df, "customer_id"
    )
    for predictions_df in (run.out_of_fold, scored_df):
        rare_df = predictions_df.where("customer_id >= 12000")
        assert rare_df.selectExpr("max(abs(prediction - target))").first()[0] < 0.2


def test_random_forest_auc_is_comparable_to_spark_ml(sample_data, folder):
    settings = Settings("rf", rounds=20)
    oof_df = cross_validate(sample_data, settings, folder).out_of_fold.where("fold = 0")

    bins_array_expr = (
        "transform(sequence(1, length(bins)), i -> ascii(substring(bins, i, 1)))"
    )
    features_df = sample_data.rows.withColumn(
        "features", array_to_vector(F.expr(bins_array_expr))
    )
    spark_ml_forest = RandomForestClassifier(
        labelCol="target",
        numTrees=20,
        maxDepth=7,
        minInstancesPerNode=40,
        maxBins=255,
        bootstrap=False,
        subsamplingRate=0.5,
        featureSubsetStrategy="0.2",
        seed=1,
    )
    scored_df = spark_ml_forest.fit(features_df.where("seat % 2 = 1")).transform(
        features_df.where("seat % 2 = 0")
    )
    spark_ml_df = scored_df.select(
        "target", vector_to_array("probability")[1].alias("prediction")
    )
    assert (
        brute_force.auc(oof_df.toPandas())
        > brute_force.auc(spark_ml_df.toPandas()) - 0.02
        > 0.8
    )


def test_random_labels_give_chance_level_auc(sample_data, folder):
    random_label = F.expr("INT(pmod(hash(customer_id), 4) = 0)")
    random_label_data = replace(
        sample_data, rows=sample_data.rows.withColumn("target", random_label)
    )
    run = cross_validate(random_label_data, Settings("rf", rounds=20), folder)
    assert brute_force.auc(run.out_of_fold.toPandas()) == pytest.approx(0.5, abs=0.07)
