"""Business segmentation: paid-order window, revenue, VIPs and status segments.

A business is 'vip' when it is among the top businesses by paid EUR in the window;
every other live business with a status is 'verified', 'previously_verified' or
'unverified' by its verification history.  Paid orders are scanned once and aggregated
per business before any join, so the one business that holds a large share of all
payments is collapsed by partial aggregation on the map side instead of landing in a
single join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import settings
from ..functions.time import utc_timestamp_literal, window_start
from .components import connect

PAID = "paid"
SUCCESS = "success"


def paid_payments(payments: DataFrame, as_of=settings.DEFAULT_AS_OF,
                  lookback_months: int = settings.LOOKBACK_MONTHS) -> DataFrame:
    """Payment rows with status exactly 'paid' created at or after the window start.

    The start is midnight UTC of as_of minus the lookback; there is no upper bound.
    Both predicates are plain comparisons, so they reach the Parquet scan.
    """
    start = utc_timestamp_literal(window_start(as_of, lookback_months))
    return payments.where((F.col("status") == PAID) & (F.col("created_at") >= start))


def paid_orders_in_window(payments: DataFrame, businesses: DataFrame,
                          as_of=settings.DEFAULT_AS_OF,
                          lookback_months: int = settings.LOOKBACK_MONTHS) -> DataFrame:
    """Paid window rows of known businesses; repeats and order versions all stay."""
    known = businesses.select("business_id")
    return (
        paid_payments(payments, as_of, lookback_months)
        .join(known, "business_id", "left_semi")
        .select("order_id", "business_id", "amount_eur", "created_at")
    )


def revenue_by_business(payments: DataFrame, as_of=settings.DEFAULT_AS_OF,
                        lookback_months: int = settings.LOOKBACK_MONTHS) -> DataFrame:
    """Paid window row count and exact EUR sum per business id (unknown ids included)."""
    return (
        paid_payments(payments, as_of, lookback_months)
        .where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("order_count"),
             F.sum("amount_eur").alias("total_amount_eur"))
    )


def business_revenue(payments: DataFrame, businesses: DataFrame,
                     as_of=settings.DEFAULT_AS_OF,
                     lookback_months: int = settings.LOOKBACK_MONTHS) -> DataFrame:
    """Per business with paid window rows: its e-mail, row count and EUR sum.

    Aggregates first, then joins the (much smaller) per-business result to businesses,
    which also drops ids that point to no business.
    """
    revenue = revenue_by_business(payments, as_of, lookback_months)
    return (
        revenue.join(businesses.select("business_id", "email"), "business_id", "inner")
        .select("business_id", "email", "order_count", "total_amount_eur")
    )


def vip_top_k(revenue: DataFrame, k: int = settings.VIP_COUNT) -> DataFrame:
    """The k businesses with the largest paid EUR sum, NULL sums last, ties by lower id.

    orderBy + limit plans as a top-k (TakeOrderedAndProject): each partition keeps only
    its best k rows, so nothing close to the full table is sorted or moved.  The rank
    window then runs over at most k rows.
    """
    order = [F.col("total_amount_eur").desc_nulls_last(), F.col("business_id").asc()]
    top = revenue.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def status_segment(businesses: DataFrame) -> DataFrame:
    """Status-based segment of each live business with a status, ignoring VIPs.

    Status comparison is case-sensitive; NULL status or a deletion time gives no row.
    """
    status = F.col("verification_status")
    segment = (
        F.when(status == SUCCESS, F.lit("verified"))
        .when(F.col("verification_first_success_at").isNotNull(), F.lit("previously_verified"))
        .otherwise(F.lit("unverified"))
    )
    return (
        businesses.where(F.col("deleted_at").isNull() & status.isNotNull())
        .select("business_id", segment.alias("business_type"))
    )


def segment_order_counts(businesses: DataFrame, revenue: DataFrame) -> DataFrame:
    """Paid window order count of every live business with a status, 0 when none."""
    live = businesses.where(F.col("deleted_at").isNull() & F.col("verification_status").isNotNull())
    return (
        live.select("business_id")
        .join(revenue.select("business_id", "order_count"), "business_id", "left")
        .select("business_id", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))
    )


def business_segments(businesses: DataFrame, revenue: DataFrame, vips: DataFrame) -> DataFrame:
    """Exactly one segment per business: VIPs first, then the status segments.

    `vips` holds at most k rows by construction (a top-k), so broadcasting it is safe at
    any data size; the other joins are planned by size at run time.
    """
    vip_ids = F.broadcast(vips.select("business_id"))
    others = status_segment(businesses).join(vip_ids, "business_id", "left_anti")
    segmented = vips.select("business_id", F.lit("vip").alias("business_type")).unionByName(others)
    return (
        segmented.join(revenue.select("business_id", "order_count"), "business_id", "left")
        .select("business_id", "business_type",
                F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))
    )


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Businesses and paid orders per segment, plus a total row with business_type NULL."""
    return (
        segments.rollup("business_type")
        .agg(F.count(F.lit(1)).alias("businesses"), F.sum("order_count").cast("bigint").alias("paid_orders"))
    )


def dormant_verified_count(businesses: DataFrame, revenue: DataFrame) -> DataFrame:
    """Verified live businesses without a paid window order; VIP membership ignored."""
    verified = businesses.where(
        (F.col("verification_status") == SUCCESS) & F.col("deleted_at").isNull()
    ).select("business_id")
    dormant = verified.join(revenue.select("business_id"), "business_id", "left_anti")
    return dormant.agg(F.count(F.lit(1)).alias("dormant_verified"))


def exclude_vips(businesses: DataFrame, vips: DataFrame) -> DataFrame:
    """Per status segment: businesses before and after removing the VIPs."""
    vip_flag = F.broadcast(vips.select("business_id", F.lit(True).alias("is_vip")))
    rows = status_segment(businesses).join(vip_flag, "business_id", "left")
    counted = rows.groupBy("business_type").agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(F.col("is_vip").isNull()).alias("after"),
    )
    spark = businesses.sparkSession
    names = spark.createDataFrame([(s,) for s in settings.SEGMENT_ORDER[1:]], "business_type string")
    return names.join(counted, "business_type", "left").select(
        "business_type",
        F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("after"),
    )


def orders_with_business(payments: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every payment row joined to its business; rows without a business are dropped.

    A row-level join on a skewed key: adaptive execution splits the oversized
    partition of the hottest business across several tasks.
    """
    dims = businesses.select("business_id", "email", "verification_status", "deleted_at")
    return payments.join(dims, "business_id", "inner").select(
        "order_id", "business_id", "status", "amount_eur", "created_at",
        "email", "verification_status", "deleted_at",
    )


def business_groups(businesses: DataFrame, memberships: DataFrame, revenue: DataFrame) -> DataFrame:
    """Each business with its group: all businesses that shared members connect, directly or through others.

    `memberships` has a business_id and user_id for each; `revenue` has order_count and total_amount_eur per
    business.  Every member links its businesses to the smallest one, so a member of very many businesses
    gives as many links as memberships, not pairs.
    """
    members = memberships.select("business_id", "user_id").distinct()
    hubs = members.groupBy("user_id").agg(F.min("business_id").alias("hub"))
    groups = connect(members.join(hubs, "user_id").select(F.col("business_id").alias("a"), F.col("hub").alias("b")))
    placed = businesses.select("business_id").join(groups.select(F.col("node").alias("business_id"), "component"), "business_id", "left") \
        .select("business_id", F.coalesce("component", "business_id").alias("group_id"))
    sums = placed.join(revenue.select("business_id", "order_count", "total_amount_eur"), "business_id", "left").groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("group_orders"),
        F.sum("total_amount_eur").cast("decimal(28,2)").alias("group_amount_eur"))
    return placed.join(sums, "group_id").select("business_id", "group_id", "group_size", "group_orders", "group_amount_eur")
