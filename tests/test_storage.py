"""Tests for stored tables, CSV files and scratch storage."""

from pathlib import Path

import pytest

from riskspark.session import run_concurrently
from riskspark.sources import stored_table
from riskspark.sources.csv_files import (
    LABELS,
    OUT_OF_FOLD,
    PREDICTIONS,
    CsvExport,
    ModelExports,
)
from riskspark.sources.files import ManifestLog, safe_folder_name
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.workspace import (
    ScratchTable,
    materialize,
    materialize_with_cleanup,
    resolve_output_folder,
    scratch_scope,
    get_shared_folder,
)
from tests.support import collect_sorted_rows


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "k int, v string").coalesce(1)


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when it is written."""
    return df.filter("raise_error('executor lost') IS NULL")


def read_csv_headers(path):
    return {part.read_text().splitlines()[0] for part in Path(path).glob("*.csv")}


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = StoredTable(folder, key=["k"])
    with pytest.raises(Exception, match="executor lost"):
        table.replace(make_failing_df(pairs(spark, (1, "a"))))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(pairs(spark, (1, "a")))
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(make_failing_df(pairs(spark, (1, "b"))))
    assert collect_sorted_rows(StoredTable(folder, key=["k"]).read()) == [(1, "a")]


def test_replace_keeps_previous_snapshot_readable(spark, folder):
    reader = StoredTable(folder)
    writer = StoredTable(folder)
    writer.replace(pairs(spark, (1, "a")))
    snapshot_df = reader.read()
    writer.replace(pairs(spark, (2, "b")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(reader.read())) == (
        [(1, "a")],
        [(2, "b")],
    )
    assert len(writer.unused_folders()) == 1


def test_upserts_supersede_older_rows_before_and_after_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stored_table, "MOST_STACKED_UPSERTS", 3)
    table = StoredTable(folder, key=["k"])
    expected = {}
    for step in range(1, 6):
        changes = {
            0: None if step % 2 else "even",
            step: "new",
            step - 1 or 9: "changed",
        }
        table.upsert(pairs(spark, *changes.items()))
        expected |= changes
        assert collect_sorted_rows(StoredTable(folder).read()) == sorted(
            expected.items()
        )
    assert collect_sorted_rows(
        table.rows_for(pairs(spark, (4, ""), (4, ""), (77, "")))
    ) == [(4, "changed")]
    assert len(table.unused_folders()) == 4


def test_partitioned_table_preserves_column_order_and_allows_empty_append(
    spark, folder
):
    table = StoredTable(folder, partition_by=["k"])
    assert table.append(pairs(spark)).columns == ["k", "v"]
    table.append(pairs(spark, (1, "a"), (2, "b")), delivery="monday")
    table.append(pairs(spark, (1, "c")))
    assert collect_sorted_rows(StoredTable(folder).read()) == [
        (1, "a"),
        (1, "c"),
        (2, "b"),
    ]
    assert collect_sorted_rows(table.written_for("monday")) == [(1, "a"), (2, "b")]
    assert table.written_for("tuesday") is None
    with pytest.raises(ValueError, match="do not have the columns"):
        table.append(spark.range(1))


def test_single_row_upsert_reads_and_rewrites_one_bucket(spark, folder, monkeypatch):
    monkeypatch.setattr(stored_table, "MOST_STACKED_UPSERTS", 2)
    table = StoredTable(folder, key=["k"], bucketed=True)
    expected = dict.fromkeys(range(99), "old")
    assert table.upsert(pairs(spark)).collect() == table.read().collect() == []
    table.upsert(pairs(spark, *expected.items()))
    files_before = set(table.read().inputFiles())
    assert (
        len(files_before) == 8
        and len(table.rows_for(pairs(spark, (7, ""))).inputFiles()) == 1
    )
    for value in ("new", "newer"):
        table.upsert(pairs(spark, (7, value)))
        assert collect_sorted_rows(StoredTable(folder).read()) == sorted(
            (expected | {7: value}).items()
        )
        assert collect_sorted_rows(table.rows_for(spark.sql("SELECT 7L AS k"))) == [
            (7, value)
        ]
    files_after = set(table.read().inputFiles())
    assert len(files_before - files_after) == len(files_after - files_before) == 1


def test_upserts_keep_one_folder_per_bucket_without_merge_on_read(spark, folder):
    table = StoredTable(folder, key=["k"], bucketed=True)
    expected = dict.fromkeys(range(99), "old")
    table.upsert(pairs(spark, *expected.items()))
    for day in ("monday", "tuesday"):
        changes = [(7, day), (200, day)]
        assert (
            collect_sorted_rows(table.upsert(pairs(spark, *changes), delivery=day))
            == changes
        )
        current_df = table.read()
        assert collect_sorted_rows(current_df) == sorted(
            (expected | dict(changes)).items()
        )
        assert len({Path(path).parent for path in current_df.inputFiles()}) == 8
    assert collect_sorted_rows(table.written_for("monday")) == [
        (7, "monday"),
        (200, "monday"),
    ]


def test_append_compaction_preserves_batch_history(spark, folder, monkeypatch):
    monkeypatch.setattr(stored_table, "MOST_STACKED_UPSERTS", 2)
    for day in range(10):
        StoredTable(folder).append(
            pairs(spark, (day % 2, "row")), delivery=f"day {day}"
        )
    table = StoredTable(folder)
    assert table.read().count() == 10 and len(table.read().inputFiles()) <= 4
    assert [day for day in range(12) if table.has_taken(f"day {day}")] == list(
        range(10)
    )


def test_conflicting_manifest_commit_fails(folder):
    ManifestLog(folder).commit(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        ManifestLog(folder).commit(1, {"by": "second"})
    assert ManifestLog(folder).newest() == (1, {"by": "first"})


def test_csv_export_writes_header_and_supersedes_previous_export(spark, folder):
    df = spark.createDataFrame([(1, 0.25)], "customer_id bigint, prediction double")
    export = CsvExport(folder, PREDICTIONS)
    assert export.path() is None
    first_path = export.write(df)
    second_path = export.write(df)
    assert export.path() == second_path != first_path
    assert read_csv_headers(second_path) == {"customer_ID,prediction"}


def test_reexporting_model_replaces_only_its_own_files(spark, folder):
    schema = "model_name string, customer_id bigint, target int, prediction double"
    names = ["m", "M", "../m", "", "x" * 400]
    exports = ModelExports(folder / "with space", OUT_OF_FOLD)
    paths = exports.write(
        spark.createDataFrame([(name, 1, None, 0.1) for name in names], schema)
    )
    exports.write(spark.createDataFrame([("m", 2, 1, float("nan"))], schema))

    expected = [(name, 1, None, 0.1) for name in names[1:]] + [("m", 2, 1, None)]
    assert collect_sorted_rows(exports.read()) == sorted(expected)
    assert len({safe_folder_name(name).lower() for name in names}) == len(names)
    assert all(
        read_csv_headers(path) == {"customer_ID,target,prediction"}
        for path in paths.values()
    )


# Synthetic label files that are deliberately malformed.
@pytest.mark.parametrize(
    "text", ["target,customer_ID\n1,7\n", "customer_ID,target\nseven,1\n"]
)
def test_csv_read_fails_on_wrong_header_or_malformed_line(spark, tmp_path, text):
    (tmp_path / "labels.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        LABELS.read(spark, str(tmp_path)).collect()


def test_scratch_and_default_output_use_shared_folder(spark):
    shared_path = get_shared_folder(spark).path.removeprefix("file:")
    assert (
        resolve_output_folder(spark, None).path
        != resolve_output_folder(spark, None).path
    )
    assert shared_path in resolve_output_folder(spark, None).path

    scratch = ScratchTable(spark.range(3))
    data_file = Path(scratch.rows.inputFiles()[0].removeprefix("file://"))
    assert data_file.is_relative_to(shared_path) and scratch.rows.count() == 3
    scratch.discard()
    assert not data_file.parent.exists() and Path(shared_path).exists()


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def list_folders():
        return set(get_shared_folder(spark).names())

    unscoped_df = materialize(spark.range(2))
    folders_before = list_folders()
    with scratch_scope():
        scoped_df = materialize_with_cleanup(
            lambda: materialize(spark.range(3)).filter("id > 0")
        )
        assert scoped_df.count() == 2 and len(list_folders() - folders_before) == 1
        run_concurrently(spark, lambda: materialize(spark.range(1)))
    assert list_folders() == folders_before and unscoped_df.count() == 2
