"""Incremental matching of returned order rows to customer pickups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from nearstock.files import join_path
from nearstock.operators.joins import join_dimension
from nearstock.operators.reshape import union_by_name
from nearstock.session import written
from nearstock.sinks.stored_table import ChangeLog, HighWaterMarks
from nearstock.sources.schemas import BIGINT, build_schema
from nearstock.streaming.live_table import LiveTable

ITEM_KEY = "order_item_id"
MATCH_SCHEMA = (
    "order_item_id bigint, shipment_id bigint, quantity bigint, order_loaded_at timestamp_ntz, kind string, "
    "rvp_qty bigint, rvp_val decimal(18,2), pickup_loaded_at timestamp_ntz"
)

# Match window for a pickup's load time, relative to the order row's load time.
EARLIEST_PICKUP = timedelta(days=-30)
LATEST_PICKUP = timedelta(days=60)

# Skew threshold: items with more order-pickup pairs than this are salted across multiple tasks.
PAIRS_PER_TASK = 100_000


def _with_salt_bucket_counts(events: DataFrame, num_partitions: int) -> DataFrame:
    """Add a ``shares`` column with the number of salt buckets for each item's order rows."""
    pair_count = count("order_loaded_at").cast("double") * count("pickup_loaded_at")
    bucket_counts = events.groupBy(ITEM_KEY).agg(
        ceil(least(pair_count / PAIRS_PER_TASK, lit(num_partitions))).alias("shares")
    )
    return join_dimension(
        events, bucket_counts.filter(col("shares") > 1), ITEM_KEY
    ).fillna({"shares": 1})


def find_new_matches(events: DataFrame) -> DataFrame:
    """Return matches involving ``is_new`` rows: ``rvp`` for pairs in the match window, ``rto`` for unmatched new orders.

    The range join uses time bins as wide as the match window. Each pickup is replicated only to the
    two bins that can contain its orders, which avoids a per-item cross join.
    """
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = _with_salt_bucket_counts(events, num_partitions)
    num_salt_buckets = col("shares")
    order_ts = col("order_loaded_at")
    pickup_ts = col("pickup_loaded_at")
    min_order_ts = pickup_ts - lit(LATEST_PICKUP)
    max_order_ts = pickup_ts - lit(EARLIEST_PICKUP)

    def to_time_bin(timestamp: Column) -> Column:
        return floor(
            unix_date(timestamp.cast("date")) / (LATEST_PICKUP - EARLIEST_PICKUP).days
        )

    order_columns = [ITEM_KEY, "shipment_id", "quantity", "order_loaded_at"]
    pickup_columns = ["rvp_qty", "rvp_val", "pickup_loaded_at"]
    order_join_key = array(
        ITEM_KEY, to_time_bin(order_ts), pmod("arrival", num_salt_buckets)
    )
    orders = events.filter(order_ts.isNotNull()).select(
        *order_columns, "is_new", order_join_key.alias("slot")
    )
    pickups = (
        events.filter(pickup_ts.isNotNull())
        .withColumn(
            "period",
            explode(array(to_time_bin(min_order_ts), to_time_bin(max_order_ts))),
        )
        .withColumn("share", explode(sequence(lit(0), num_salt_buckets - 1)))
        .select(
            array(ITEM_KEY, "period", "share").alias("offered"),
            col("is_new").alias("new_pickup"),
            *pickup_columns,
        )
    )
    match_condition = (col("slot") == col("offered")) & order_ts.between(
        min_order_ts, max_order_ts
    )
    # An explicit partition count stops AQE from coalescing partitions with small input but large join output.
    orders = orders.repartition(num_partitions, "slot")
    pickups = pickups.repartition(num_partitions, "offered").hint("merge")
    return (
        orders.join(
            pickups, match_condition & (col("is_new") | col("new_pickup")), "left"
        )
        .filter(col("is_new") | pickup_ts.isNotNull())
        .select(
            *order_columns,
            when(pickup_ts.isNull(), "rto").otherwise("rvp").alias("kind"),
            *pickup_columns,
        )
    )


def current_matches(matches: DataFrame) -> DataFrame:
    """Drop ``rto`` rows that were superseded by a later pickup for the same order."""
    order_keys = [ITEM_KEY, "order_loaded_at"]
    is_pickup = col("kind") == "rvp"
    matched_orders = matches.filter(is_pickup).select(*order_keys).distinct()
    return matches.filter(is_pickup).unionByName(
        join_dimension(
            matches.filter(~is_pickup), matched_orders, order_keys, "left_anti"
        )
    )


def return_matching(
    orders: DataFrame, pickups: DataFrame, table_path: str
) -> LiveTable:
    """Build a live table that matches all returned orders and pickups received so far.

    A stream-stream outer join would require a watermark and drop late rows. Instead, both sides are persisted
    and each batch appends only the matches that involve its own rows. An order row is classified as ``rto``
    until its pickup arrives, so unmatched rows are already in the table whenever the input ends.
    """
    spark = orders.sparkSession
    returned_orders = orders.filter(col("unit_status") == "returned")
    events = union_by_name(
        returned_orders.select(
            ITEM_KEY,
            "shipment_id",
            "quantity",
            col("loaded_at").alias("order_loaded_at"),
        ),
        pickups.select(
            ITEM_KEY, "rvp_qty", "rvp_val", col("loaded_at").alias("pickup_loaded_at")
        ),
    )
    event_log_schema = StructType(
        [*events.schema, *build_schema(batch=BIGINT, arrival=BIGINT)]
    )
    event_log = ChangeLog(spark, join_path(table_path, "arrivals"), event_log_schema)
    match_log = ChangeLog(
        spark, table_path, StructType.fromDDL(MATCH_SCHEMA), current_matches
    )

    def write_batch(batch_df: DataFrame, marks: HighWaterMarks) -> bool:
        if match_log.latest_commit().includes(marks):
            return False
        (batch_id,) = marks.values()
        event_log.append(
            batch_df.withColumns(
                {"batch": lit(batch_id), "arrival": monotonically_increasing_id()}
            ),
            marks,
        )
        history = event_log.read().withColumn("is_new", col("batch") == batch_id)
        batch_keys = written(
            history.filter("is_new").select(ITEM_KEY).distinct(), "touched-items"
        )
        pruned_history = history.filter(
            col(ITEM_KEY).between(
                *batch_keys.agg(F.min(ITEM_KEY), F.max(ITEM_KEY)).first()
            )
        )
        affected_events = written(
            join_dimension(pruned_history, batch_keys, ITEM_KEY, "left_semi"),
            "related-arrivals",
        )
        return match_log.append(
            written(find_new_matches(affected_events), "new-matches"), marks
        )

    return LiveTable(match_log, events, write_batch)
