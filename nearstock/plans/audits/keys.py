"""Audits for duplicate keys in lookup tables and orphaned foreign keys in fact tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from nearstock.functions.aggregates import total
from nearstock.operators.joins import flag_distinct_keys, merge_join
from nearstock.operators.reshape import union_by_name
from nearstock.plans.waterfall.policy import KEYS_BY_SHEET, filter_sheets


class ForeignKey(NamedTuple):
    """A reference from ``column`` in ``table`` to the column of the same name in ``target``."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("order_unit", "product_key", "product_dim"),
    ForeignKey("order_unit", "seller_key", "seller_dim"),
    ForeignKey("order_unit", "geo_key", "geo_dim"),
    ForeignKey("fulfilment_unit", "product_key", "product_dim"),
    ForeignKey("fulfilment_unit", "seller_key", "seller_dim"),
    ForeignKey("fulfilment_unit", "geo_key", "geo_dim"),
    ForeignKey("return_fact", "order_item_id", "order_unit"),
    ForeignKey("sales_day", "sku", "product_dim"),
    ForeignKey("sales_day", "pincode", "geo_dim"),
)


def lookup_key_audit(
    products: DataFrame, geo: DataFrame, policy: DataFrame
) -> DataFrame:
    """Find duplicate lookup keys. ``variants`` is 1 for harmless exact duplicates and higher for conflicting rows."""

    def count_variants(df: DataFrame, lookup_name: Column, *keys: Column) -> DataFrame:
        key_cols = [key.alias(f"key_{i}") for i, key in enumerate(keys, start=1)]
        return (
            df.groupBy(*df.columns)
            .count()
            .select(lookup_name.alias("lookup_name"), *key_cols, "count")
        )

    def get_sheet_key(position: int) -> Column:
        key_by_sheet = {
            sheet: keys[position]
            for sheet, keys in KEYS_BY_SHEET.items()
            if position < len(keys)
        }
        return coalesce(
            *[
                when(col("sheet") == sheet, col(key))
                for sheet, key in key_by_sheet.items()
            ]
        )

    return (
        union_by_name(
            count_variants(
                products.drop("product_key"), lit("product_dim"), col("sku")
            ),
            count_variants(geo.drop("geo_key"), lit("geo_dim"), col("pincode")),
            count_variants(
                filter_sheets(policy, *KEYS_BY_SHEET),
                col("sheet"),
                get_sheet_key(0),
                get_sheet_key(1),
            ),
        )
        .groupBy("lookup_name", "key_1", "key_2")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .filter(col("row_count") > 1)
    )


def orphan_audit(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row per foreign key with its null and orphan row counts.

    Each table is scanned once for all its foreign keys. Rows are pre-aggregated by key value before
    the join to the target, so a hot key is joined as a single row.
    """
    fks_by_type = defaultdict(list)
    for fk in foreign_keys:
        fks_by_type[tables[fk.table].schema[fk.column].dataType].append(fk)
    count_dfs = [
        _count_foreign_key_values(tables, fks, foreign_keys)
        for fks in fks_by_type.values()
    ]
    # One placeholder row per foreign key keeps empty tables in the report.
    placeholders = (
        count_dfs[0]
        .sparkSession.range(0, len(foreign_keys), 1, 1)
        .select(col("id").cast("int").alias("link"))
    )
    is_orphan = ~col("is_null") & isnull("known")
    summary = (
        union_by_name(placeholders, *count_dfs)
        .groupBy("link")
        .agg(
            total("rows").alias("row_count"),
            total("rows", col("is_null")).alias("null_rows"),
            total("rows", is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    return summary.select(
        get(lit([fk.table for fk in foreign_keys]), "link").alias("table_name"),
        get(lit([fk.column for fk in foreign_keys]), "link").alias("column_name"),
        *summary.columns[1:],
    )


def _count_foreign_key_values(
    tables: Mapping[str, DataFrame],
    fks: Sequence[ForeignKey],
    all_fks: Sequence[ForeignKey],
) -> DataFrame:
    """Count ``rows`` per foreign key and value, flagging values found in the target. ``fks`` must share a data type."""
    targets = sorted({(fk.target, fk.column) for fk in fks})

    def build_reference(fk: ForeignKey) -> Column:
        target_id = targets.index((fk.target, fk.column))
        return struct(
            lit(all_fks.index(fk)).alias("link"),
            lit(target_id).alias("target"),
            col(fk.column).alias("value"),
        )

    reference_dfs = [
        tables[table].select(
            inline(array(*[build_reference(fk) for fk in fks if fk.table == table]))
        )
        for table in sorted({fk.table for fk in fks})
    ]
    target_dfs = [
        tables[table].select(lit(target_id).alias("target"), col(column).alias("value"))
        for target_id, (table, column) in enumerate(targets)
    ]
    return merge_join(
        union_by_name(*reference_dfs)
        .groupBy("link", "target", "value")
        .agg(count("*").alias("rows")),
        flag_distinct_keys(union_by_name(*target_dfs), ["target", "value"], "known"),
        on=["target", "value"],
    ).select("link", "rows", isnull("value").alias("is_null"), "known")
