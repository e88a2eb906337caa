"""Parse CSV files into records and fields, with the same rules regardless of file size.

Outside quotes, LF, CRLF and CR each terminate a record and may be mixed. Whitespace-only lines are
skipped. A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
Inside a quoted field, quotes are escaped by doubling and line breaks are preserved.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    from_csv,
    inline,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from nearstock.files import literal
from nearstock.operators.joins import join_dimension
from nearstock.operators.reshape import union_by_name
from nearstock.session import written

QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,\r]*+'
UNCLOSED_QUOTE_PATTERN = rf'(?:{FIELD_PATTERN}[,\r])*+"{QUOTED_CONTENT_PATTERN}\z'

CSV_OPTIONS = {"escape": '"', "mode": "FAILFAST", "columnPruning": "false"}


def find_multiline_files(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Return the files that contain a multiline quoted field, using a single scan of all paths."""
    lines_df = spark.read.text([literal(path) for path in paths])
    matches = (
        lines_df.filter(_has_unclosed_quote())
        .select("_metadata.file_path")
        .distinct()
        .collect()
    )
    suffixes = tuple(unquote(urlsplit(uri).path) for (uri,) in matches)
    return {path for path in paths if path.endswith(suffixes)}


def read_fields(
    spark: SparkSession,
    paths: Sequence[str],
    n_cols: int,
    multiline: set[str] | None = None,
) -> DataFrame:
    """Read the records after each file's header as string columns ``_0``, ``_1`` and so on.

    The job fails if a record does not have exactly ``n_cols`` fields.
    Files are split across tasks. Only files with multiline fields need an intermediate copy and shuffles.
    When reading several groups of files, pass the result of :func:`find_multiline_files` as ``multiline``
    to avoid a scan per group.
    """
    schema = ", ".join(f"_{i} string" for i in range(n_cols))
    multiline = find_multiline_files(spark, paths) if multiline is None else multiline
    dfs = []
    if single_line_paths := [literal(path) for path in paths if path not in multiline]:
        dfs.append(
            spark.read.schema(schema)
            .options(header=True, **CSV_OPTIONS)
            .csv(single_line_paths)
        )
    if multiline_paths := [literal(path) for path in paths if path in multiline]:
        row = from_csv("record", schema, CSV_OPTIONS)
        dfs.append(
            _reassemble_records(spark.read.text(multiline_paths, lineSep="\n")).select(
                inline(array(row))
            )
        )
    return union_by_name(*dfs)


def _has_unclosed_quote() -> Column:
    """Whether a line that starts a record ends inside a quoted field."""
    return col("value").contains('"') & col("value").rlike(
        rf"\A{UNCLOSED_QUOTE_PATTERN}"
    )


def _in_quotes_after_line(start_state: Column) -> Column:
    """Return whether a line ends inside a quoted field, given that its block starts inside (1) or outside (0) one."""
    return pmod(coalesce("settled", start_state) + col("flips"), 2) == 1


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add each line's block-local quote state and a running count of completed records for both start states."""
    block_cols = col("_metadata.file_path").alias("file"), col(
        "_metadata.file_block_start"
    ).alias("block")
    stays_open = col("value").rlike(
        rf'\A{QUOTED_CONTENT_PATTERN}(?:\z|"[^,\r]*+[,\r]{UNCLOSED_QUOTE_PATTERN})'
    )
    opens, stays = col("opens"), col("stays")
    window = (
        Window.partitionBy("file", "block")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # A line either sets the quote state regardless of the previous state, or preserves or toggles it.
    resolved_state = last(
        when(opens == stays, opens.cast("int") - col("flips")), ignorenulls=True
    )
    return (
        lines_df.select(
            *block_cols, monotonically_increasing_id().alias("line"), "value"
        )
        .withColumns({"opens": _has_unclosed_quote(), "stays": stays_open})
        .withColumn("flips", count_if(opens & ~stays).over(window))
        .withColumn("settled", resolved_state.over(window))
        .withColumns(
            {
                f"ends_{state}": count_if(~_in_quotes_after_line(lit(state))).over(
                    window
                )
                for state in (0, 1)
            }
        )
        .drop("opens", "stays")
    )


def _with_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Add each line's record ``number`` within its file and an ``open`` flag for lines ending inside quotes."""
    # Materialize once, because two scans of a file may split it into different blocks.
    states_df = written(_with_quote_state(lines_df), "csv-lines")
    last_line_aggs = (
        max_by(name, "line").alias(name)
        for name in ("flips", "settled", "ends_0", "ends_1")
    )
    prior_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_state = col("start")
    flips_before = col("flips_before")
    resolved_state = last(col("settled") - flips_before, ignorenulls=True).over(
        prior_blocks
    )
    record_count = when(start_state == 1, col("ends_1")).otherwise(col("ends_0"))
    blocks_df = (
        states_df.groupBy("file", "block")
        .agg(*last_line_aggs)
        .withColumn("flips_before", zeroifnull(F.sum("flips").over(prior_blocks)))
        .withColumn("start", pmod(zeroifnull(resolved_state) + flips_before, 2))
        .select(
            "file",
            "block",
            "start",
            zeroifnull(F.sum(record_count).over(prior_blocks)).alias("ends_before"),
        )
    )
    return (
        join_dimension(states_df, blocks_df, ["file", "block"])
        .withColumn("open", _in_quotes_after_line(start_state))
        .withColumn(
            "number", col("ends_before") + record_count - (~col("open")).cast("int")
        )
    )


def _reassemble_records(lines_df: DataFrame) -> DataFrame:
    """Rejoin multiline fields and return the text of each ``record`` after the header."""
    joined_text = array_join(
        sort_array(collect_list(struct("block", "line", "value")))["value"], "\n"
    )
    # An unterminated quoted field would otherwise consume the rest of the file.
    eof_check = when(
        bool_and("open"),
        raise_error(concat("file", lit(" ends inside a quoted field"))),
    )
    records = regexp_extract_all(
        eof_check.otherwise(joined_text),
        lit(f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"),
        0,
    )
    return (
        _with_record_numbers(lines_df)
        .groupBy("file", "number")
        .agg(records.alias("records"))
        .select("number", posexplode("records").alias("part", "record"))
        .filter(
            (col("number") + col("part") > 0) & col("record").rlike(r"[^\x00-\x20]")
        )
    )
