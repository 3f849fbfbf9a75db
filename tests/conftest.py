"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskspark import limits
from riskspark.session import get_session
from riskspark.sources.files import Folder
from riskspark.sources.tables import TABLE_COLUMNS
from tests import odd_tables
from tests.support import create_session_with_config


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """A session with limits low enough that small inputs exercise the large-data code paths."""
    return create_session_with_config(
        spark,
        {
            limits.MAX_HISTORY_ROWS.key: 8,
            limits.MAX_JOIN_KEY_ROWS.key: 5,
            limits.DELIVERY_ROWS.key: 0,
            limits.RANKING_ROWS.key: 1,
            limits.MAX_INLINE_CODES.key: 1,
            limits.MAX_COLLECTED_BYTES.key: 0,
            limits.MAX_HISTOGRAM_BYTES.key: 2**21,
            limits.MAX_GATHERED_ROWS.key: 0,
            limits.MAX_REEVALUATED_TREES.key: 2,
            limits.MAX_BROADCAST_TREES.key: 5,
            limits.MAX_MODEL_NODES.key: 200,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample tables, which contain about a thousand training customers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Path to a dataset with no customers, in which only the model tables have rows."""
    path = tmp_path_factory.mktemp("empty")
    model_tables = {
        "model_specs": odd_tables.model_specs(),
        "saved_trees": odd_tables.saved_trees(),
    }
    for name in TABLE_COLUMNS:
        odd_tables.write_table(path, name, model_tables.get(name, []))
    return str(path)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))
