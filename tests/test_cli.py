"""Test the CLI on files with string keys, uppercase column names and no ingestion metadata columns."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskspark.cli import main
from tests import brute_force


@pytest.fixture
def command(spark, capsys):
    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def write_synthetic_statements(folder: Path, name: str) -> pd.DataFrame:
    """Write synthetic statements and labels for 600 customers and return the labels.

    The payment feature is strongly predictive of default.
    """
    rng = np.random.default_rng(len(name))
    labels = pd.DataFrame(
        {
            "customer_ID": [f"{name}{i:x}" for i in range(600)],
            "target": rng.integers(2, size=600),
        }
    )
    statements = labels.merge(
        pd.DataFrame({"S_2": ["2017-03-09", "2017-04-07"]}), how="cross"
    )
    statements["P_2"] = rng.normal(-statements.pop("target"), 0.4).astype("float32")
    statements["D_63"] = rng.choice(["CO", "CR"], len(statements))
    statements.to_parquet(folder / f"{name}.parquet")
    labels.to_csv(folder / f"{name}.csv", index=False)
    return labels


def test_model_lifecycle(command, tmp_path):
    store = tmp_path / "portfolio"
    write_synthetic_statements(tmp_path, "train")
    test_labels = write_synthetic_statements(tmp_path, "test")
    command(
        "prepare-training", store, tmp_path / "train.parquet", tmp_path / "train.csv"
    )
    command("prepare-scoring", store, tmp_path / "test.parquet")

    command("add", store, "first try", "--boosting", "rf", "--rounds", 4, "--folds", 3)
    with pytest.raises(SystemExit, match="exists already"):
        command("add", store, "first try")
    with pytest.raises(SystemExit, match="has not been trained"):
        command("predict", store, "first try")

    assert "risk score 0." in command("train", store, "first try")
    files = Path(
        command("predict", store, "first try", "--combine", "mean").strip()
    ).glob("*.csv")
    predictions = pd.concat(map(pd.read_csv, files))
    assert (
        len(predictions) == 600
        and brute_force.auc(predictions.merge(test_labels)) > 0.9
    )
    test_score = command("evaluate", store, "first try", tmp_path / "test.csv").split()[
        -1
    ]
    assert test_score in command("list", store)

    command("remove", store, "first try")
    assert "first try" not in command("list", store)
    with pytest.raises(SystemExit, match="no model named"):
        command("train", store, "first try")


def test_runs_job_with_options(command, odd_dir, tmp_path):
    assert "bagging_sample" in command("jobs")
    command(
        "run",
        "bagging_sample",
        odd_dir,
        "rounds=2",
        "bag_fraction=1.0",
        "--result",
        tmp_path / "bags",
    )
    bags = pd.read_parquet(tmp_path / "bags")
    assert set(bags.round_no) == {1, 2} and bags.in_bag.all()
    with pytest.raises(SystemExit, match="has no option colour"):
        command("run", "log_loss", odd_dir, "colour=red")
