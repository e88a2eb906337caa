"""Readers for CSV files exported from spreadsheets and planning tools.

Each file starts with a header. ``NA`` is read as null. An empty field is null in a numeric column
and an empty string in a string column. Quotes inside a quoted field are escaped by doubling.
"""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error, trim, when
from pyspark.sql.types import StructField, StructType

from nearstock.files import Files, join_path, literal
from nearstock.functions.columns import quoted
from nearstock.functions.dates import weekly_dates
from nearstock.operators.reshape import create_empty_dataframe, union_by_name
from nearstock.sources.checks import InputError, require_path, require_columns
from nearstock.sources.csv_records import read_fields, find_multiline_files
from nearstock.sources.schemas import DATE, TEXT, build_schema

log = logging.getLogger(__name__)

NULL_MARKER = "NA"
HEADER_READER_THREADS = 16


def find_export(spark: SparkSession, base_dir: str, name: str) -> str | None:
    """Return the path of ``<name>.csv`` or the ``<name>`` subdirectory in ``base_dir``, or None if neither exists."""
    fs = Files(spark)
    return next(
        filter(
            fs.exists, [join_path(base_dir, f"{name}.csv"), join_path(base_dir, name)]
        ),
        None,
    )


def list_exports(spark: SparkSession, path: str) -> list[str]:
    """The file at ``path`` or the files below it; :class:`InputError` if the path does not exist."""
    return Files(spark).data_files(require_path(spark, path))


def group_files_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group files by their column names. Only the first line of each is read."""
    with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
        header_lines = list(pool.map(Files(spark).first_line, paths))
    paths_by_header = defaultdict(list)
    for path, line in zip(paths, header_lines):
        names = next(csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")]), [])
        paths_by_header[tuple(name.strip() for name in names)].append(path)
    return dict(paths_by_header)


def _read_columns_by_name(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    multiline: set[str] | None = None,
) -> DataFrame:
    """Read the given columns as raw strings from files whose column order may differ."""
    dfs = []
    for header, group_paths in group_files_by_header(spark, paths).items():
        require_columns(group_paths[0], header, columns)
        normalized_header = [name.lower() for name in header]
        exprs = [
            f"_{normalized_header.index(name.lower())} AS {quoted(name)}"
            for name in columns
        ]
        dfs.append(
            read_fields(spark, group_paths, len(header), multiline).selectExpr(*exprs)
        )
    return union_by_name(*dfs)


def _parse_field(field: StructField) -> Column:
    raw_value = coalesce(quoted(field.name), lit(""))
    if field.dataType == TEXT:
        return when(raw_value != NULL_MARKER, raw_value).alias(field.name)
    parse_error = raise_error(
        concat(lit(f"Column {field.name} holds the unreadable value "), raw_value)
    )
    parsed_value = coalesce(raw_value.try_cast(field.dataType), parse_error)
    return when(~trim(raw_value).isin("", NULL_MARKER), parsed_value).alias(field.name)


def read_export_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the schema's columns by name. Raise :class:`InputError` immediately if a file is missing one."""
    if not paths:
        return create_empty_dataframe(spark, schema)
    return _read_columns_by_name(spark, paths, schema.names).select(
        *map(_parse_field, schema)
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory. If no schema is given, infer it with an extra pass."""
    paths = list_exports(spark, path)
    if schema is None:
        options = dict(
            header=True,
            escape='"',
            multiLine=True,
            nullValue=NULL_MARKER,
            inferSchema=True,
        )
        schema = spark.read.csv(
            [literal(path) for path in paths], enforceSchema=False, **options
        ).schema
    return read_export_files(spark, paths, schema)


def read_sheet(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read a manually maintained sheet as strings, taking columns from its header (typically one per centre).

    ``required`` columns must be present and missing ``optional`` ones are null; both are matched
    case-insensitively. Unnamed columns, such as exported row numbers, are dropped.
    """
    declared_cols = dict.fromkeys([*optional, *required], TEXT)
    dfs = [create_empty_dataframe(spark, build_schema(**declared_cols))]
    for header, group_paths in group_files_by_header(
        spark, list_exports(spark, path)
    ).items():
        require_columns(group_paths[0], header, required)
        names = [
            name.lower() if name.lower() in declared_cols else name for name in header
        ]
        exprs = [
            f"nullif(coalesce(_{i}, ''), '{NULL_MARKER}') AS {quoted(name)}"
            for i, name in enumerate(names)
            if name
        ]
        dfs.append(read_fields(spark, group_paths, len(header)).selectExpr(*exprs))
    return union_by_name(*dfs)


@dataclass(frozen=True)
class Snapshots:
    """Combined snapshot rows, tagged with ``file_date``, and the dates whose snapshot is missing."""

    rows: DataFrame
    absent: list[date]


def read_weekly_snapshots(
    spark: SparkSession, root: str, anchor: date, weeks: int, schema: StructType
) -> Snapshots:
    """Read the files or subdirectories of ``root`` whose name contains one of the weekly dates as ``yyyy-MM-dd``."""
    fs = Files(spark)
    if not fs.is_folder(root):
        raise InputError(f"{root} is not a folder")
    names = fs.names(root)
    paths_by_date = {}
    missing_dates = []
    for file_date in weekly_dates(anchor, weeks):
        entries = [
            join_path(root, name)
            for name in names
            if _extract_first_date(name) == file_date.isoformat()
        ]
        paths = [path for entry in entries for path in fs.data_files(entry)]
        if paths:
            paths_by_date[file_date] = paths
        else:
            log.warning("%s has no snapshot for %s", root, file_date)
            missing_dates.append(file_date)
    if not paths_by_date:
        return Snapshots(
            create_empty_dataframe(
                spark, StructType([StructField("file_date", DATE), *schema])
            ),
            missing_dates,
        )
    multiline = find_multiline_files(
        spark, [path for paths in paths_by_date.values() for path in paths]
    )
    snapshot_dfs = [
        _read_columns_by_name(spark, paths, schema.names, multiline).withColumn(
            "file_date", lit(file_date)
        )
        for file_date, paths in paths_by_date.items()
    ]
    return Snapshots(
        union_by_name(*snapshot_dfs).select("file_date", *map(_parse_field, schema)),
        missing_dates,
    )


def _extract_first_date(name: str) -> str | None:
    match = re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", name)
    return match and match.group()
