"""Attribution of allocated losses to twelve causes and a residual, subject to caps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from nearstock.config import LossRules
from nearstock.functions.columns import row_sum
from nearstock.functions.numbers import at_least_zero, without_dust
from nearstock.operators.cascade import UNLIMITED, allocate_with_caps
from nearstock.plans.waterfall.caps import CENTRE_CAUSES
from nearstock.plans.waterfall.placement import STRUCTURAL_BUCKETS, structural_buckets

CASCADE_BUCKETS = tuple(f"{cause}_loss" for cause in LossRules.cause_order)
BUCKETS = (*STRUCTURAL_BUCKETS, "low_depth_loss", *CASCADE_BUCKETS)
MEASURES = ("regional_units", "national_units", *BUCKETS, "residual")
FRACTIONAL_MEASURES = (*CASCADE_BUCKETS, "residual")

# Buckets that take precedence over low depth. Low depth overrides all the others.
BUCKETS_BEFORE_LOW_DEPTH = ("serviceability_loss", "tax_loss", "u2s_loss")


def attribute_losses(capped: DataFrame, cause_order: Sequence[str]) -> DataFrame:
    """Attribute each row's ``allocated_units`` to the seven operational causes in priority order.

    Caps apply per row and are not shared: every destination may use its centre's full cap.
    """
    caps = {
        **{cause: f"{cause}_cap" for cause in CENTRE_CAUSES},
        "exclusion": when(col("excluded"), UNLIMITED),
        "promotion": at_least_zero("promotion_cap"),
    }
    if sorted(cause_order) != sorted(caps):
        raise ValueError(
            f"The order of causes must name each of {', '.join(caps)} once"
        )
    bucket_caps = {f"{cause}_loss": caps[cause] for cause in cause_order}
    return allocate_with_caps(
        capped, "allocated_units", bucket_caps, rest="unexplained_units"
    )


def combine_losses(attributed: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Sum the cascade buckets across centres to one row per (sku, pincode), then add the structural buckets.

    The rows are still partitioned by sku, so this aggregation needs no shuffle.
    """
    group_keys = [
        "sku",
        "pincode",
        *[f"labels.{label}" for label in labels],
        "units",
        "regional_units",
        "national_units",
    ]
    return (
        attributed.groupBy(*group_keys, "reason", "low_depth")
        .agg(*[F.sum(bucket).alias(bucket) for bucket in CASCADE_BUCKETS])
        .withColumns(structural_buckets())
    )


def apply_low_depth_override(losses: DataFrame) -> DataFrame:
    """Reattribute a slow-moving sku's loss to low depth, since it would not have been stocked regionally anyway."""
    low_depth_loss = when(
        col("low_depth"), col("national_units") - row_sum(BUCKETS_BEFORE_LOW_DEPTH)
    ).otherwise(0)
    zero_if_overridden = when(col("low_depth_loss") > 0, 0)
    return losses.withColumn("low_depth_loss", low_depth_loss).withColumns(
        {
            bucket: zero_if_overridden.otherwise(col(bucket))
            for bucket in ("vendor_loss", *CASCADE_BUCKETS)
        }
    )


def with_residual(losses: DataFrame) -> DataFrame:
    """Add a ``residual`` column with the national units not attributed to any cause."""
    residual = at_least_zero(col("national_units") - row_sum(BUCKETS))
    cleaned_measures = {name: without_dust(name) for name in FRACTIONAL_MEASURES}
    return losses.withColumn("residual", residual).withColumns(cleaned_measures)
