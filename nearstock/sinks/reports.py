"""Publish outputs as plain CSV or Parquet directories that are fully replaced on a rerun.

A run writes to ``<root>/_staging`` and moves its outputs into place only once all are complete.
Replaced outputs are archived in ``<root>/_history``, so previously published figures remain available.

In the CSV files an unquoted empty field is null and ``""`` is an empty string, so all strings round-trip.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nearstock.files import Files, join_path, literal


def weekly_report_name(report: str, week_start: date) -> str:
    """Return a report's output name for the given week."""
    return f"{report}/week={week_start.isoformat()}"


def read_report(
    spark: SparkSession, paths: str | Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read published CSV directories, failing on any header or row that does not match ``schema``."""
    return spark.read.csv(
        literal(paths) if isinstance(paths, str) else [literal(path) for path in paths],
        schema=schema,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
        # Use a sentinel that matches no real value, so only unquoted empty fields are read as null.
        nullValue=uuid.uuid4().hex,
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published Parquet directory with all columns, including partition columns, in schema order."""
    return spark.read.schema(schema).parquet(literal(path)).select(*schema.names)


class Publication:
    """Context manager that stages a run's outputs and, on success, publishes them in place of the previous ones."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._run = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )
        self._names: list[str] = []

    def __enter__(self) -> Publication:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is not None:
            return
        fs = Files(self._spark)
        # Archive all old outputs before publishing new ones, so an interruption never leaves a mix of two runs.
        for name in reversed(self._names):
            if fs.exists(join_path(self._root, name)):
                fs.move(
                    join_path(self._root, name),
                    join_path(self._root, "_history", self._run, name),
                )
        for name in self._names:
            fs.move(self.draft(name), join_path(self._root, name))

    def draft(self, name: str) -> str:
        """Return a path in this run's staging directory."""
        return join_path(self._root, "_staging", self._run, name)

    def stage(self, name: str) -> str:
        """Register an output to be published as ``<root>/<name>`` and return its staging path."""
        self._names.append(name)
        return self.draft(name)

    def csv(self, name: str, df: DataFrame) -> str:
        """Stage ``df`` as CSV with a header and return the staging path."""
        path = self.stage(name)
        df.write.csv(
            path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return path

    def parquet(self, name: str, df: DataFrame, divided_by: Sequence[str] = ()) -> str:
        """Stage ``df`` as Parquet, partitioned by the ``divided_by`` columns, and return the staging path."""
        path = self.stage(name)
        df.write.partitionBy(*divided_by).parquet(path)
        return path


def publish_report(df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``df`` as CSV to ``<root>/<name>`` and read it back."""
    with Publication(df.sparkSession, root) as publication:
        publication.csv(name, df)
    return read_report(df.sparkSession, join_path(root, name), df.schema)


def publish_table(
    df: DataFrame, root: str, name: str, divided_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as Parquet to ``<root>/<name>`` and read it back."""
    with Publication(df.sparkSession, root) as publication:
        publication.parquet(name, df, divided_by)
    return read_table(df.sparkSession, join_path(root, name), df.schema)
