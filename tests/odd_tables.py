"""Small synthetic input tables that cover edge cases for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskspark.layout import CATEGORICAL
from riskspark.sources.tables import STATEMENT_COLUMNS, TABLE_COLUMNS

NAN, INF = float("nan"), float("inf")
MEASURE_COLUMNS = list(STATEMENT_COLUMNS)[4:]

# Codes that differ only in case, whitespace or Unicode form, and two whose UTF-16 order is reversed.
STRING_VALUES = ["KA", "KA", "KB", "ka", "KA ", "", "NA", "10"]
STRING_VALUES += ["K\u00c4", "KA\u0308", "\uff21", "\U0001f600"]
MODEL_NAMES = ["main", "Main", "a/b \u00fc%20=", "only_ones", "tied"]

# Synthetic label lines, deliberately malformed.
RAW_CSV_LINES = [
    "1,1",
    "2,0\r",
    '"3","1"',
    " 4 , 0 ",
    '" 5",1',
    "﻿6,1",
    "﻿﻿7,1",
    "8,1\r\r",
    "009,0",
    "",
    "   ",
    None,
    "\r",
    "10",
    "11,1,",
    ",",
    "12;1",
    "13,2",
    "14,01",
    '15,"',
    '""16"",1',
    "17\n,1",
    "\t18,1",
    "1" * 19 + ",0",
    "9" * 18 + ",1",
    "١٢,1",
    "-19,0",
    "20,1\n",
    "1,0",
    "777,1",
]
CSV_HEADERS = {
    "a.csv": "customer_ID,target",
    "B.csv": '\ufeff"customer_ID" , target\r',
    "swapped.csv": "target,customer_ID",
    "case.csv": "customer_id,target",
    "extra.csv": "customer_ID,target,",
    "null.csv": None,
}


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    """Write an input table as Parquet, filling columns missing from a row with null."""
    ddl = ", ".join(
        f"{column} {sql_type}" for column, sql_type in TABLE_COLUMNS[name].items()
    )
    table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))
    pq.write_table(table, folder / f"{name}.parquet", row_group_size=400)


def _random_feature_value(
    rng: random.Random, column: str, risk: float, use_unseen_category: bool
):
    sql_type = STATEMENT_COLUMNS[column]
    if column == "d_42" or rng.random() < 0.15:
        return rng.choice([None, NAN]) if sql_type in ("float", "double") else None
    if sql_type == "string":
        return "never in training" if use_unseen_category else rng.choice(STRING_VALUES)
    if column in CATEGORICAL:
        return rng.choice([0.0, -0.0, 1.0, 0.5] if sql_type == "float" else [-1, 2, 10])
    if sql_type.endswith("int"):
        bits = {"tinyint": 7, "smallint": 15, "int": 31}[sql_type]
        return rng.choices([rng.randrange(6), -(2**bits), 2**bits - 1], [60, 1, 1])[0]
    if column == "d_87":
        return 1.0
    extreme_values = {
        "b_5": [65519.0, 65520.0, -1e6, 1e300],
        "s_5": [2.0**-25, 1e-12],
        "b_9": [INF, -INF],
    }
    if column in extreme_values and rng.random() < 0.08:
        return rng.choice(extreme_values[column])
    return round((risk + rng.gauss(0, 0.3)) * 512) / 512


def statements(customers: range, start: date, seed: int) -> list[dict]:
    """Generate statement histories with gaps, duplicates, restatements and null keys.

    The data is skewed: one customer has a third of the rows.
    """
    rng = random.Random(seed)
    customer_ids = [c for c in customers for _ in range(rng.choice([1, 1, 2, 3, 6]))]
    customer_ids += [customers[0]] * (len(customer_ids) // 2) + [None] * 3
    rng.shuffle(customer_ids)
    rows = []
    for statement_id, customer_id in enumerate(customer_ids, start=-5):
        statement_date = start + timedelta(days=30 * rng.randrange(6))
        load_delay = timedelta(days=rng.choice([0, 7, 8, 70]))
        row = {
            "statement_id": statement_id,
            "customer_id": customer_id,
            "s_2": None if rng.random() < 0.05 else statement_date,
            "loaded_at": datetime(
                statement_date.year, statement_date.month, statement_date.day
            )
            + load_delay,
        }
        if rng.random() > 0.03:
            use_unseen_category = seed == 2 and rng.random() < 0.1
            row |= {
                name: _random_feature_value(
                    rng, name, (customer_id or 0) % 3 == 0, use_unseen_category
                )
                for name in MEASURE_COLUMNS
            }
        rows += [row] * rng.choices([1, 2], [9, 1])[0]
    return rows + [rows[7]] * 40


def labels() -> list[dict]:
    """Generate mostly learnable labels with duplicates, conflicts, invalid targets and orphan keys."""
    pairs = [(c, int((c % 3 == 0) != (c % 11 == 0))) for c in range(1, 260) if c % 17]
    pairs += [(1, 0)] * 90
    pairs += [(2, 1), (17, None), (34, -1), (4, 7), (None, 1), (None, None), (999, 1)]
    return [
        {"customer_id": customer_id, "target": target} for customer_id, target in pairs
    ]


def label_lines() -> list[dict]:
    """Generate raw CSV lines for one file per header variant and one file without a header.

    Several files share a delivery timestamp.
    """
    files = {
        name: enumerate([header, *RAW_CSV_LINES[i:]], 1)
        for i, (name, header) in enumerate(CSV_HEADERS.items())
    }
    files["headless.csv"] = enumerate(RAW_CSV_LINES, 2)
    lines = [
        (name, line_no, text)
        for name, content in files.items()
        for line_no, text in content
    ]
    return [
        {
            "line_id": line_id,
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "delivered_at": datetime(2026, 3, 1 if name == "swapped.csv" else 2),
        }
        for line_id, (name, line_no, text) in enumerate(lines)
    ]


def _random_prediction(
    rng: random.Random, target: int | None, signal_strength: float = 0.3
) -> float | None:
    if rng.random() < 0.1:
        return rng.choice(
            [None, NAN, -0.1, 1.5, INF, 0.0, -0.0, 1.0, 5e-324, 0.1 + 0.2]
        )
    return round(signal_strength * (target == 1) + rng.random() * 0.6, 2)


def past_scores() -> list[dict]:
    """Generate past predictions with ties, invalid values, rescored customers and single-class groups."""
    rng, rows = random.Random(4), []
    for model_name in MODEL_NAMES:
        for dataset in ("oof", "test"):
            for customer_id in [*range(1, 140), *range(1, 20), *[5] * 60]:
                target = rng.choices([int(customer_id % 3 == 0), None, -1], [30, 1, 1])[
                    0
                ]
                target = 1 if model_name == "only_ones" else target
                row = {
                    "score_id": len(rows),
                    "model_name": model_name,
                    "dataset": dataset,
                    "fold": rng.choice([0, 1, 1, None]) if dataset == "oof" else None,
                    "customer_id": customer_id,
                    "target": target,
                    "prediction": (
                        0.5 if model_name == "tied" else _random_prediction(rng, target)
                    ),
                    "scored_at": datetime(2024, 9, 30)
                    + timedelta(hours=rng.choice([0, 24, 30])),
                }
                rows.append(row)
    return [
        *rows,
        rows[0] | {"score_id": -1, "model_name": "unrated", "prediction": None},
    ]


def round_scores() -> list[dict]:
    """Generate per-round predictions.

    Includes null, empty and truncated arrays, an all-null round and a single-class fold.
    """
    rng, rows = random.Random(5), []
    for model_name in MODEL_NAMES[:2]:
        for fold in range(3):
            for customer_id in [*range(60), *range(8)]:
                target = rng.choices(
                    [int(customer_id % 3 == 0 and fold < 2), None], [20, 1]
                )[0]
                predictions = [
                    _random_prediction(rng, target, min(r, 3) / 10) for r in range(9)
                ]
                predictions[4] = None
                row = {
                    "trace_id": len(rows),
                    "model_name": model_name,
                    "fold": fold,
                    "target": target,
                    "dataset": "valid" if customer_id % 2 else "train",
                    "customer_id": customer_id,
                    "predictions": rng.choices(
                        [predictions, predictions[:5], [], None], [20, 2, 1, 1]
                    )[0],
                }
                rows.append(row)
    return rows


def model_specs() -> list[dict]:
    """Return specs for fitted and unfitted models, some with invalid training settings."""
    specs = [
        ("main", "dart", 2, 4, True),
        ("never scored", "rf", 2, 4, True),
        ("Main", "gbdt", 3, 2, False),
        ("MAIN", "rf", 2, 2, False),
        ("typo", "Dart", 2, 2, False),
        ("one fold", "rf", 1, 2, False),
        ("no rounds", "gbdt", 2, 0, False),
        ("unset", None, None, None, False),
    ]
    columns = ("model_name", "boosting_type", "n_cv_fold", "num_boost_round", "fitted")
    return [dict(zip(columns, spec, strict=True), model_type="trees") for spec in specs]


def saved_trees() -> list[dict]:
    """Generate small trees.

    Includes unknown features, null missing-value directions, empty category lists and null leaves.
    """
    rng = random.Random(6)
    splits = [
        ("p_2_last", 0.5),
        ("b_5_max", 65520.0),
        ("b_9_mean", 0.3),
        ("s_8_min", 0.0),
        ("d_42_std", 0.1),
        ("s_3_last_round2", 0.12),
        ("b_1_last_mean_diff", 0.0),
        ("p_3_diff1", 0.2),
        ("b_38_nunique", 1.0),
        ("d_64_count", 2.0),
        ("b_2_mean", 1 / 3),
        ("d_999_last", 1.0),
        ("d_39_last_round2", 9.0),
        ("p_2_std", None),
        ("b_30_last", 2.0),
        ("b_38_last", ["-1", "10"]),
        ("d_63_last", ["KA", "", "KÄ", None]),
        ("d_64_last", []),
        ("d_44_last", ["3", "-128"]),
    ]

    def make_tree(num_splits: int) -> list[dict]:
        nodes = []
        for node_no in range(num_splits):
            feature, split_value = rng.choice(splits)
            node = {
                "feature": feature,
                "left_node": 2 * node_no + 1,
                "right_node": 2 * node_no + 2,
            }
            node["categories" if isinstance(split_value, list) else "threshold"] = (
                split_value
            )
            nodes.append(node | {"missing_left": rng.choice([True, False, None])})
        leaf_values = [
            rng.choices([rng.gauss(0, 1), None], [9, 1])[0]
            for _ in range(num_splits + 1)
        ]
        return nodes + [{"leaf_value": value} for value in leaf_values]

    folds = [("dart_main", 0), ("dart_main", 3), ("Dart_Main", 7), ("gbdt_quick", 1)]
    rounds = [
        (name, fold, round_no) for name, fold in folds for round_no in range(8, 0, -1)
    ]
    return [
        {
            "tree_id": tree_id,
            "model_name": name,
            "fold": fold,
            "round_no": round_no,
            "weight": rng.choice([1.0, 0.25]),
            "nodes": make_tree(rng.choice([0, 3, 7, 12])),
        }
        for tree_id, (name, fold, round_no) in enumerate(rounds)
    ]


def write_all_tables(folder: Path) -> None:
    """Write all nine tables. Ten customers have both training and scoring statements."""
    write_table(
        folder, "train_statements", statements(range(1, 200), date(2022, 9, 2), seed=1)
    )
    write_table(
        folder,
        "test_statements",
        statements(range(190, 280), date(2024, 4, 21), seed=2),
    )
    write_table(
        folder, "wide_statements", statements(range(1, 12), date(2022, 1, 31), seed=3)
    )
    write_table(folder, "default_labels", labels())
    for make_rows in (label_lines, past_scores, round_scores, model_specs, saved_trees):
        write_table(folder, make_rows.__name__, make_rows())
