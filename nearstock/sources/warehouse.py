"""Access warehouse tables by name."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nearstock.files import Files, join_path
from nearstock.session import run_in_parallel
from nearstock.sources.checks import InputError, require_path, require_columns
from nearstock.sources.schemas import TABLES, WIDE_TABLES

CATALOG_PREFIX = "catalog:"
SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


class Warehouse:
    """Tables stored as ``<location>/<name>.parquet``, or in a database specified as ``catalog:<database>``.

    ``warehouse["sales_day"]`` returns only the declared columns that exist in storage, so a query on a
    missing column fails instead of reading nulls. Wide tables also keep their undeclared columns.
    ``replaced`` maps table names to DataFrames that override them, such as data loaded from exported files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        replaced: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = str(location)
        self.replaced = dict(replaced or {})
        self._schemas: dict[str, StructType] = {}

    @property
    def _in_catalog(self) -> bool:
        return self.location.startswith(CATALOG_PREFIX)

    def address(self, name: str) -> str:
        """Return the table's path, or its qualified name in the catalog."""
        if self._in_catalog:
            return f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
        return join_path(self.location, f"{name}.parquet")

    def __contains__(self, name: str) -> bool:
        exists = (
            self.spark.catalog.tableExists
            if self._in_catalog
            else Files(self.spark).exists
        )
        return name in self.replaced or exists(self.address(name))

    def schema(self, name: str) -> StructType:
        """Return the table's read schema. Raise :class:`InputError` if the table does not exist."""
        if name in self.replaced:
            return self.replaced[name].schema
        if name not in self._schemas:
            stored = {field.name.lower(): field for field in self._stored_schema(name)}
            declared = [field for field in TABLES[name] if stored.pop(field.name, None)]
            self._schemas[name] = StructType(
                [*declared, *(stored.values() if name in WIDE_TABLES else ())]
            )
        return self._schemas[name]

    def _stored_schema(self, name: str) -> StructType:
        if name not in self:
            raise InputError(f"{self.address(name)} does not exist")
        if self._in_catalog:
            return self.spark.table(self.address(name)).schema
        try:
            # Merge schemas for wide tables, because a new centre's column may exist only in newer files.
            return self.spark.read.parquet(
                self.address(name), mergeSchema=name in WIDE_TABLES
            ).schema
        except AnalysisException as error:
            if error.getCondition() != SCHEMA_INFERENCE_ERROR:
                raise
            return TABLES[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.replaced:
            return self.replaced[name]
        schema = self.schema(name)
        if self._in_catalog:
            return self.spark.table(self.address(name)).to(schema)
        return self.spark.read.schema(schema).parquet(self.address(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Load the named tables concurrently and return them in the given order."""
        return run_in_parallel(self.spark, self.__getitem__, names, len(names))

    def require(self, required_cols: Mapping[str, Iterable[str]]) -> list[DataFrame]:
        """Return the named tables in order. Raise :class:`InputError` if any is missing a required column."""
        dfs = self.tables(*required_cols)
        for name, columns in required_cols.items():
            require_columns(name, self.schema(name).names, columns)
        return dfs

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        schema = self.schema(name)
        source = self.address(name)
        if self._in_catalog:
            return reader.table(source).to(schema)
        if not Files(self.spark).is_folder(require_path(self.spark, source)):
            # The file stream source requires a directory or glob, so convert a single file path to a glob.
            source = re.sub(r"(.)\Z", r"[\1]", source)
        return reader.schema(schema).parquet(source)

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, object],
        tables: Iterable[str] | None = None,
    ) -> DataFrame:
        """Run a SQL statement with ``tables`` (by default all existing tables) registered as temp views.

        ``:name`` parameters are bound as typed values, never interpolated into the SQL, and Spark
        rejects statements with unbound parameters.
        """
        for name in (
            [name for name in TABLES if name in self] if tables is None else tables
        ):
            self[name].createOrReplaceTempView(name)
        return self.spark.sql(statement, args=dict(parameters))


def read_snapshot(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the given columns from a Parquet snapshot. Raise :class:`InputError` if any is missing."""
    snapshot_df = spark.read.parquet(require_path(spark, path))
    require_columns(path, snapshot_df.columns, columns)
    return snapshot_df.select(*columns)
