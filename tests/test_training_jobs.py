"""The jobs that train tree ensembles, judged on held-out accuracy and on what they leave behind."""

from pathlib import Path

import pandas as pd
import pytest
from riskspark.learning.registry import ModelRegistry
from riskspark.plans import shared_sql, training
from riskspark.sources.files import Folder
from tests import brute_force
from tests.support import run_sql, started_together


def of(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("training")

    def run(job):
        return (
            job(spark, sample_dir, str(root / job.__name__)).toPandas(),
            root / job.__name__,
        )

    with started_together(request, run) as results:
        yield results


@pytest.fixture
def result(job, runs) -> pd.DataFrame:
    return runs[job].result()[0]


@pytest.fixture
def output(job, runs) -> Path:
    return runs[job].result()[1]


@pytest.fixture(scope="module")
def labels(sample_dir) -> pd.DataFrame:
    return run_sql(sample_dir, f"FROM {shared_sql.LABELS}").to_pandas()


@pytest.fixture(scope="module")
def training_labels(sample_dir) -> dict[int, int]:
    sql = f"FROM {shared_sql.LABELS} SEMI JOIN train_statements USING (customer_id)"
    return dict(run_sql(sample_dir, sql).to_pandas().itertuples(index=False))


def read_csv(folder: Path, pattern: str) -> pd.DataFrame:
    parts = [
        pd.read_csv(part, float_precision="round_trip") for part in folder.glob(pattern)
    ]
    rows = pd.concat([part for part in parts if len(part)])
    return rows.rename(columns={"customer_ID": "customer_id"})


def index_by_customer(rows: pd.DataFrame, column: str) -> dict:
    assert rows.customer_id.is_unique
    return dict(zip(rows.customer_id, rows[column], strict=True))


@of(training.train_registered_models)
def test_registered_models(spark, sample_dir, job, result, output, training_labels):
    models = result.set_index("model_name").sort_index()
    trained = models.loc[["forest_next", "gbdt_next"]]
    failed = models.loc[["one_fold", "typo_mode"]]
    assert (
        len(models) == 4
        and set(trained.status) == {"ok"}
        and set(failed.status) == {"failed"}
    )
    assert trained.fold_models.tolist() == [3, 2]
    assert set(trained.oof_rows) == {len(training_labels)}
    assert failed.drop(columns="status").isna().all(axis=None)
    for name, score in trained.train_score.items():
        written = read_csv(output, f"models/{name}-*/*/out_of_fold_csv/*/*.csv")
        assert 0.3 <= score == pytest.approx(brute_force.risk_score(written))

    registry = ModelRegistry(Folder(spark, str(output / "models")))
    listing = registry.listing().toPandas().set_index("model_name")
    assert len(listing) == 10 and listing.fitted["gbdt_next"]
    assert "'drat'" in listing.message["typo_mode"]
    finished = set(output.glob("models/*_next-*/**/*"))
    again = job(spark, sample_dir, str(output)).toPandas()
    assert again.set_index("model_name").sort_index().equals(models)
    assert set(output.glob("models/*_next-*/**/*")) == finished


@of(training.evaluate_registered_model)
def test_evaluating_a_model_by_name(spark, sample_dir, job, result, output, labels):
    usable = result[result.status == "ok"]
    written = read_csv(output, "models/gbdt_next-*/*/scores/*/predictions/*/*.csv")
    assert index_by_customer(written, "prediction") == index_by_customer(
        usable, "prediction"
    )
    assert result.prediction.isna().equals(result.status != "ok")
    out_of_fold = read_csv(output, "models/gbdt_next-*/*/out_of_fold_csv/*/*.csv")
    expected = [
        brute_force.risk_score(out_of_fold),
        brute_force.risk_score(written.merge(labels)),
    ]
    (scores,) = result[["train_score", "test_score"]].drop_duplicates().to_numpy()
    assert scores.tolist() == pytest.approx(expected) and expected[1] >= 0.25
    assert brute_force.auc(usable.dropna()) >= 0.75

    registry = ModelRegistry(Folder(spark, str(output / "models")))
    (entry,) = (
        registry.listing()
        .where("test_score IS NOT NULL OR status IS NOT NULL")
        .collect()
    )
    assert (entry.model_name, entry.fitted, entry.test_score) == (
        "gbdt_next",
        True,
        scores[1],
    )
    with pytest.raises(LookupError, match="has not been trained"):
        registry.finished_run("forest_next")
    with pytest.raises(LookupError, match="no model named"):
        job(spark, sample_dir, str(output), "GBDT_NEXT")
    with pytest.raises(ValueError, match="folds must be"):
        job(spark, sample_dir, str(output), "one_fold")


@of(training.detect_population_shift)
def test_population_shift(sample_dir, result, output):
    for cohort, rows in result.groupby("cohort"):
        sql = f"SELECT DISTINCT customer_id FROM {cohort}_statements WHERE customer_id NOTNULL"
        assert sorted(rows.customer_id) == sorted(
            run_sql(sample_dir, sql)[0].to_pylist()
        )
        assert abs(2 * rows.fold.sum() - len(rows)) <= 1
    for _, rows in result.assign(target=result.cohort == "test").groupby("fold"):
        (auc,) = set(rows.fold_auc)
        assert auc == pytest.approx(brute_force.auc(rows)) and 0.63 <= auc <= 0.9
    shares = pd.read_parquet(
        next(output.glob("population_shift/shifted_inputs/segment=*"))
    )
    assert shares.groupby("feature").gain_share.sum().idxmax().startswith(("b_", "s_"))


@of(training.reload_fold_models)
def test_reloaded_models(result, labels, training_labels):
    assert result.same.all() and len(result) == 2 * len(training_labels)
    first, second = (rows for _, rows in result.merge(labels).groupby("fold"))
    assert index_by_customer(first, "prediction") != index_by_customer(
        second, "prediction"
    )
    assert min(brute_force.auc(first), brute_force.auc(second)) >= 0.75


@of(training.resume_cross_validation)
def test_resumed_run(spark, sample_dir, result, output, training_labels):
    plain = training.cross_validate_dart(
        spark, sample_dir, str(output), rounds=12
    ).toPandas()
    assert index_by_customer(result, "prediction") == index_by_customer(
        plain, "prediction"
    )
    assert index_by_customer(result, "target") == training_labels
    assert result.prediction.equals(result.straight_prediction)
    assert set(zip(result.fold, result.rounds_after_restart, strict=True)) == {
        (0, 0),
        (1, 6),
    }
    assert all(brute_force.auc(rows) >= 0.75 for _, rows in result.groupby("fold"))


@of(training.tune_model_settings)
def test_tuning(result, output, training_labels):
    assert len(result) == 6 and set(result.oof_rows) == {len(training_labels)}
    assert result.risk_score[result.is_best].tolist() == [result.risk_score.max()]
    for row in result.itertuples():
        written = read_csv(
            output,
            f"runs/{row.boosting_type}-{row.num_boost_round}rounds*/*_csv/*/*.csv",
        )
        assert 0.3 <= row.risk_score == pytest.approx(brute_force.risk_score(written))
        assert row.log_loss == pytest.approx(
            brute_force.log_loss(written.target, written.prediction)
        )
        assert row.log_loss < brute_force.log_loss(
            written.target, written.target.mean()
        )


@of(training.trained_feature_importance)
def test_importance(result):
    assert (
        result.groupby("fold").feature.nunique().tolist() == [188, 188]
        and len(result) == 376
    )
    assert (result.gain_share > 0).equals(result.splits > 0)
    for _, rows in result.groupby("fold"):
        signal, noise = (
            rows.gain_share[rows.feature.str.startswith(sources)].sum()
            for sources in (("p_2_", "b_2_", "d_48_"), ("d_66_", "d_117_", "d_126_"))
        )
        assert rows.gain_share.sum() == pytest.approx(1) and signal > noise


@of(training.backward_feature_selection)
def test_backward_selection(result):
    trials = result.sort_values("step_no")
    sets = [set(inputs) for inputs in trials.inputs]
    assert len(sets[0]) == 188 and len(sets) > 1
    assert all(later < earlier for earlier, later in zip(sets, sets[1:], strict=False))
    held = trials[trials.risk_score >= trials.risk_score.cummax() - 0.01]
    assert trials.n_inputs[trials.is_selected].tolist() == [held.n_inputs.min()]


def test_models_whose_names_differ_in_case_train_apart_on_odd_rows(
    cramped_spark, odd_dir
):
    rows = training.train_registered_models(cramped_spark, odd_dir).collect()
    trained = {row.model_name: row.fold_models for row in rows if row.status == "ok"}
    assert trained == {"Main": 3, "MAIN": 2} and len(rows) == 6
