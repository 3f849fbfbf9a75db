"""Label and prediction files: CSV with a header, written in parallel as a folder of part files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.numeric import nan_as_null
from riskspark.functions.sql import nested_literal, create_small_dataframe
from riskspark.layout import KEY
from riskspark.limits import collect_models
from riskspark.sources.files import Folder, ManifestLog, safe_folder_name, unique_name

log = logging.getLogger(__name__)

KEY_HEADER = "customer_ID"
READ_OPTIONS = {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"}


@dataclass(frozen=True)
class CsvFormat:
    """A CSV schema: the customer key followed by ``fields``, given as (name, SQL type) pairs."""

    fields: tuple[tuple[str, str], ...]
    key_type: str = "bigint"

    @property
    def schema(self) -> str:
        """The schema as a DDL string, using the column names in the CSV header."""
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in ((KEY_HEADER, self.key_type), *self.fields)
        )

    def project(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the CSV columns, converting NaN to null so it is written as an empty field."""
        field_exprs = [
            f"{nan_as_null(name)} AS {name}" if dtype == "double" else name
            for name, dtype in self.fields
        ]
        return rows.selectExpr(f"{KEY} AS {KEY_HEADER}", *field_exprs, *extra_columns)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or folder, failing on a header mismatch or a malformed line."""
        df = spark.read.schema(self.schema).options(**READ_OPTIONS).csv(path)
        return df.withColumnRenamed(KEY_HEADER, KEY)


LABELS = CsvFormat((("target", "int"),))
PREDICTIONS = CsvFormat((("prediction", "double"),))
OUT_OF_FOLD = CsvFormat((("target", "int"), ("prediction", "double")))


class CsvExport:
    """A versioned CSV export. A write supersedes the current version only once it has completed."""

    def __init__(self, folder: Folder, file_format: CsvFormat) -> None:
        self._folder = folder
        self._format = file_format
        self._versions = ManifestLog(folder)

    def path(self) -> str | None:
        """Return the path of the current version, or None if nothing has been exported."""
        export_dir = self._versions.newest()[1].get("files")
        return export_dir and (self._folder / export_dir).path

    def write(self, rows: DataFrame) -> str:
        """Export ``rows`` and return the output path."""
        next_version = self._versions.newest()[0] + 1
        export_dir = unique_name(f"export-{next_version}")
        path = (self._folder / export_dir).path
        self._format.project(rows).write.csv(path, header=True)
        self._versions.commit(next_version, {"files": export_dir})
        log.info("wrote %s", path)
        return path


class ModelExports:
    """CSV exports partitioned by model. Re-exporting a model supersedes only that model's files."""

    def __init__(self, folder: Folder, file_format: CsvFormat) -> None:
        self._folder = folder
        self._format = file_format
        self._versions = ManifestLog(folder)

    def paths(self) -> dict[str, str]:
        """Return the current export path of each model."""
        partitions = self._versions.newest()[1].get("models", {})
        return {model: (self._folder / name).path for model, name in partitions.items()}

    def write(self, rows: DataFrame) -> dict[str, str]:
        """Export all models in ``rows`` in one pass and return their paths by ``model_name``."""
        models = [
            row.model_name
            for row in collect_models(rows.select("model_name").distinct())
        ]
        partition_values = {model: safe_folder_name(model) for model in models}
        version, manifest = self._versions.newest()
        export_dir = unique_name(f"export-{version + 1}")
        export_df = rows.withColumn(
            "model",
            nested_literal(partition_values, "MAP<STRING, STRING>")[rows.model_name],
        )
        writer = self._format.project(export_df, "model").write.partitionBy("model")
        writer.csv((self._folder / export_dir).path, header=True)

        new_partitions = {
            model: f"{export_dir}/model={name}"
            for model, name in partition_values.items()
        }
        self._versions.commit(
            version + 1, {"models": manifest.get("models", {}) | new_partitions}
        )
        paths = {
            model: (self._folder / name).path for model, name in new_partitions.items()
        }
        for model, path in paths.items():
            log.info("wrote %s for model %r", path, model)
        return paths

    def read(self) -> DataFrame:
        """Read the current exports of all models, adding the original ``model_name`` to each row."""
        spark, paths = self._folder.spark, self.paths()
        if paths:
            model_by_partition = {
                path.rpartition("/")[2]: model for model, path in paths.items()
            }
            partition_dir = F.expr("split_part(_metadata.file_path, '/', -2)")
            reader = spark.read.schema(self._format.schema).options(**READ_OPTIONS)
            df = reader.csv(list(paths.values())).select(
                nested_literal(model_by_partition, "MAP<STRING, STRING>")[
                    partition_dir
                ].alias("model_name"),
                "*",
            )
        else:
            df = create_small_dataframe(
                spark, [], f"model_name string, {self._format.schema}"
            )
        return df.withColumnRenamed(KEY_HEADER, KEY)
