"""Parquet tables with exactly-once batch writes.

Each batch writes the partitions it changes to a new directory, then a small commit file listing the
current directories and applied batches. Until that file exists, readers see the previous state::

    <root>/data/version=<id>/<partition column>=<value>/*.parquet
    <root>/commits/<number>.json

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from nearstock.files import Files, join_path, literal
from nearstock.functions.aggregates import sums
from nearstock.operators.joins import join_null_safe
from nearstock.operators.reshape import create_empty_dataframe
from nearstock.session import cached
from nearstock.sources.checks import InputError

DATA_DIR = "data"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each task writes one file per partition. Up to this many tasks, rebalancing is not worth the shuffle.
SMALL_WRITER_COUNT = 32

# A change log compacts this many batches into one, then this many compacted results, and so on.
COMPACTION_FAN_IN = 8

# Takes the existing rows of the affected partitions and a batch of changes; returns the partitions' new rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Reduces unordered changes to the current rows. Must be idempotent, as it is reapplied to its own output.
Reducer = Callable[[DataFrame], DataFrame]

# Maps each source to its latest batch ID. A one-off load is a source with batch ID 0.
HighWaterMarks = Mapping[str, int]


def upsert_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts rows by ``keys``."""
    return lambda target, changes: join_null_safe(
        target, changes.select(*keys), keys, "left_anti"
    ).unionByName(changes)


def sum_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums the non-key columns of existing and incoming rows by ``keys``."""

    def sum_measures(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        measures = [name for name in target_df.columns if name not in keys]
        return target_df.unionByName(changes_df).groupBy(*keys).agg(*sums(*measures))

    return sum_measures


def all_rows(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the identity reducer for insert-only logs."""
    return rows


@dataclass(frozen=True)
class Commit:
    """A table's state: its schema, high-water marks and the data versions of each partition."""

    schema: dict
    number: int = 0
    marks: dict[str, int] = field(default_factory=dict)
    versions: dict[str, list[str]] = field(default_factory=dict)
    reducer: str = all_rows.__name__

    def includes(self, marks: HighWaterMarks) -> bool:
        """Return whether every batch in ``marks`` has already been applied."""
        return all(
            self.marks.get(source, -1) >= batch_id for source, batch_id in marks.items()
        )

    def folders(
        self, root: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the data directories of the given partitions (all by default)."""
        return [
            join_path(root, DATA_DIR, version, partition)
            for partition, versions in self.versions.items()
            if partitions is None or partition in partitions
            for version in versions
        ]

    def unused_folders(self, fs: Files, root: str) -> list[str]:
        """List superseded and uncommitted data directories under ``root``."""
        active_dirs = set(self.folders(root))
        data_dir = join_path(root, DATA_DIR)
        version_dirs = [join_path(data_dir, name) for name in fs.names(data_dir)]
        all_dirs = [
            join_path(version_dir, name)
            for version_dir in version_dirs
            for name in fs.names(version_dir)
        ]
        return [path for path in all_dirs if path not in active_dirs]

    def save(self, fs: Files, root: str) -> None:
        """Write the commit file, making this the table's current state."""
        fs.write_line(_commit_path(root, self.number), json.dumps(asdict(self)))

    def read(
        self, spark: SparkSession, root: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table as of this commit."""
        schema = StructType.fromJson(self.schema)
        paths = self.folders(root, partitions)
        if not paths:
            return create_empty_dataframe(spark, schema)
        reader = spark.read.schema(schema).option("basePath", join_path(root, DATA_DIR))
        return reader.parquet(*map(literal, paths)).select(*schema.names)


def _new_version(commit_id: int) -> str:
    return f"version=v{commit_id}-{uuid.uuid4().hex[:12]}"


def _commit_path(root: str, commit_id: int) -> str:
    return join_path(root, "commits", f"{commit_id:012}.json")


def _find_latest_commit(fs: Files, root: str) -> Commit | None:
    """Return the latest commit, if any. Commit numbers are contiguous, so a binary search avoids listing them."""
    upper_bound = 1
    while fs.exists(_commit_path(root, upper_bound)):
        upper_bound *= 2
    latest_id = bisect_left(
        range(1, upper_bound), True, key=lambda n: not fs.exists(_commit_path(root, n))
    )
    return (
        Commit(**json.loads(fs.first_line(_commit_path(root, latest_id))))
        if latest_id
        else None
    )


def read_stored_table(
    spark: SparkSession, root: str, reducers: Sequence[Reducer] = ()
) -> DataFrame:
    """Read the committed rows of the table at ``root``. For a change log, ``reducers`` must include its reducer."""
    commit = _find_latest_commit(Files(spark), root)
    if commit is None:
        raise InputError(f"{root} holds no stored table")
    reducers_by_name = {reducer.__name__: reducer for reducer in (all_rows, *reducers)}
    if commit.reducer not in reducers_by_name:
        raise InputError(f"{root} has to be read with {commit.reducer}")
    return reducers_by_name[commit.reducer](commit.read(spark, root))


class StoredTable:
    """A Parquet table partitioned by a date or integer column.

    ``partition_col`` names that column. If it is not in ``schema``, it is derived from ``expr``.
    For :meth:`merge` it must be determined by the merge key, so a key never changes partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_col: str,
        expr: Column | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._partition = partition_col
        self._partition_value = col(partition_col) if expr is None else expr
        self._files = Files(spark)

    def latest_commit(self) -> Commit:
        """Return the latest commit, or an empty commit if there is none yet."""
        commit = _find_latest_commit(self._files, self.root) or Commit(
            self.schema.jsonValue()
        )
        if not all(name.startswith(f"{self._partition}=") for name in commit.versions):
            raise ValueError(f"{self.root} is not divided by {self._partition}")
        return commit

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to partitions returned by :meth:`partitions_of`."""
        return self.latest_commit().read(self.spark, self.root, partitions)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the partition names for ``rows``. Partitions are calendar-based, so the result is bounded."""
        values = (
            rows.select(self._partition_value.alias("value"))
            .distinct()
            .selectExpr("string(value)")
            .collect()
        )
        return {
            f"{self._partition}={NULL_PARTITION if value is None else value}"
            for (value,) in values
        }

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        marks: HighWaterMarks,
        cache: bool = True,
    ) -> bool:
        """Rewrite the partitions affected by ``changes_df``. Skip and return False if the batch was already applied.

        The changes are read twice. Disable ``cache`` when recomputing is cheaper than caching, as for a Parquet scan.
        """
        previous = self.latest_commit()
        if previous.includes(marks):
            return False
        with cached(changes_df) if cache and previous.versions else nullcontext():
            affected_partitions = (
                self.partitions_of(changes_df) if previous.versions else set()
            )
            target_df = previous.read(self.spark, self.root, affected_partitions)
            self._commit(
                previous,
                merge_fn(target_df, changes_df),
                marks,
                replaced=affected_partitions,
            )
        return True

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories for an external retention job to delete between batches."""
        return self.latest_commit().unused_folders(self._files, self.root)

    def _commit(
        self,
        previous: Commit,
        rows: DataFrame,
        marks: HighWaterMarks,
        replaced: Collection[str],
    ) -> None:
        commit_id = previous.number + 1
        version = _new_version(commit_id)
        output_df = rows.to(self.schema).withColumn(
            self._partition, self._partition_value
        )
        if (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            > SMALL_WRITER_COUNT
        ):
            # Rebalancing coalesces a small partition into one file while splitting a large one across tasks.
            output_df = output_df.hint("rebalance", self._partition)
        output_df.write.partitionBy(self._partition).parquet(
            join_path(self.root, DATA_DIR, version)
        )
        versions = {
            name: list(dirs)
            for name, dirs in previous.versions.items()
            if name not in replaced
        }
        for name in self._files.names(join_path(self.root, DATA_DIR, version)):
            versions.setdefault(name, []).append(version)
        Commit(
            self.schema.jsonValue(), commit_id, {**previous.marks, **marks}, versions
        ).save(self._files, self.root)


class ChangeLog:
    """An append-only, merge-on-read table for keys that are too scattered to partition.

    Every ``COMPACTION_FAN_IN`` batches are compacted into one in the next tier. A batch therefore writes
    roughly its own size, write amplification is logarithmic, and readers open few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        reducer: Reducer = all_rows,
    ):
        self.spark = spark
        self.root = root
        self.schema = schema.toNullable()
        self._reducer = reducer
        self._files = Files(spark)

    def latest_commit(self) -> Commit:
        """Return the latest commit, or an empty commit if there is none yet."""
        return _find_latest_commit(self._files, self.root) or Commit(
            self.schema.jsonValue()
        )

    def read(self) -> DataFrame:
        """Read the committed changes and reduce them to the current rows."""
        return self._reducer(self.latest_commit().read(self.spark, self.root))

    def append(self, changes_df: DataFrame, marks: HighWaterMarks) -> bool:
        """Append a batch. Skip and return False if it was already applied."""
        previous = self.latest_commit()
        if previous.includes(marks):
            return False
        commit_id = previous.number + 1
        tier = next(
            level for level in count() if commit_id % COMPACTION_FAN_IN ** (level + 1)
        )
        lower_tiers = [f"tier={level}" for level in range(tier)]
        df = self._reducer(
            changes_df.to(self.schema).unionByName(
                previous.read(self.spark, self.root, lower_tiers)
            )
        )
        version = _new_version(commit_id)
        tier_dir = f"tier={tier}"
        # Sort by the first column so that selective key lookups benefit from data skipping.
        df.sortWithinPartitions(self.schema.names[0]).write.parquet(
            join_path(self.root, DATA_DIR, version, tier_dir)
        )
        versions = {
            name: dirs
            for name, dirs in previous.versions.items()
            if name not in lower_tiers
        }
        versions[tier_dir] = [*versions.get(tier_dir, []), version]
        marks = {**previous.marks, **marks}
        Commit(
            self.schema.jsonValue(), commit_id, marks, versions, self._reducer.__name__
        ).save(self._files, self.root)
        return True

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories for an external retention job to delete between batches."""
        return self.latest_commit().unused_folders(self._files, self.root)
