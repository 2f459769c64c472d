"""Reports over the final issue rows, the payments history and the run itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date


def report_tags(final_rows: DataFrame) -> DataFrame:
    """Final rows exploded to one row per standard tag name (split on ', ', '' dropped)."""
    names = F.filter(F.split(F.col("subcategory"), ", "), lambda n: n != "")
    return final_rows.select("*", F.explode(names).alias("tag_name"))


def recurring_issues_by_month(final_rows: DataFrame, created: DataFrame) -> DataFrame:
    """Distinct tickets and businesses per standard tag and UTC month of ticket creation."""
    dated = report_tags(final_rows).join(created, "ticket_id", "left")
    return dated.groupBy("tag_name", F.trunc(utc_date(F.col("created_at")), "month").alias("month")).agg(
        F.count_distinct("ticket_id").alias("tickets"), F.count_distinct("business_id").alias("businesses"))


def tickets_per_day(final_rows: DataFrame, created: DataFrame) -> DataFrame:
    """Distinct tickets per standard tag and UTC day; tickets without a creation time are left out."""
    dated = report_tags(final_rows).select("ticket_id", "tag_name").join(created.where(F.col("created_at").isNotNull()), "ticket_id")
    return dated.groupBy("tag_name", utc_date(F.col("created_at")).alias("day")).agg(F.count_distinct("ticket_id").alias("tickets"))


def issue_spikes(final_rows: DataFrame, created: DataFrame, days: int = 28, least: int = 3, factor: float = 3) -> DataFrame:
    """Tickets per standard tag and UTC day against the tag's mean over the `days` days before.

    A day is a spike with at least `least` tickets and more than `factor` times that mean, once
    `days` days of history exist.  Tickets without a creation time are left out.
    """
    counts = tickets_per_day(final_rows, created)
    before = Window.partitionBy("tag_name").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    first_day = counts.agg(F.min("day")).scalar()
    baseline = F.coalesce(F.sum("tickets").over(before), F.lit(0)) / F.lit(float(days))
    return counts.withColumn("baseline", baseline).select(
        "tag_name", "day", "tickets", "baseline",
        ((F.col("tickets") >= least) & (F.col("tickets") > factor * F.col("baseline"))
         & (F.datediff(F.col("day"), first_day) >= days)).alias("spike"))


def recurring_issues(final_rows: DataFrame) -> DataFrame:
    return report_tags(final_rows).groupBy("tag_name", "category", "business_type").agg(
        F.count_distinct("ticket_id").alias("tickets"), F.count_distinct("business_id").alias("businesses")
    )


def category_share_by_segment(issues: DataFrame) -> DataFrame:
    """Per segment and issue category: issue rows, distinct tickets, and the category's
    share of the segment's analysed tickets (placeholder rows count as category '')."""
    per_category = issues.groupBy("business_type", "category").agg(
        F.count(F.lit(1)).alias("issues"), F.count_distinct("ticket_id").alias("tickets"))
    per_segment = issues.groupBy("business_type").agg(F.count_distinct("ticket_id").alias("segment_tickets"))
    return per_category.join(per_segment, per_category["business_type"].eqNullSafe(per_segment["business_type"])).select(
        per_category["business_type"], "category", "issues", "tickets",
        (F.col("tickets") / F.col("segment_tickets")).alias("ticket_share"))


def prioritize_issues(final_rows: DataFrame) -> DataFrame:
    """Tags ranked by VIP businesses affected, then by the affected businesses' order sum.

    Each (tag, business) is reduced first, so a business with many rows counts once. A ticket
    has one business, so the businesses' ticket counts add up. The final dense rank runs over
    one row per tag, a set bounded by the taxonomy.
    """
    known = F.col("business_id").isNotNull()
    total = lambda name: F.coalesce(F.sum(F.when(known, F.col(name))), F.lit(0)).cast("bigint").alias(name)
    ranked = (
        report_tags(final_rows).groupBy("tag_name", "business_id")
        .agg(F.max(F.coalesce("business_order_count", F.lit(0))).alias("order_sum"),
             F.max((F.col("business_type") == "vip").cast("int")).alias("vip_businesses"),
             F.count_distinct("ticket_id").alias("tickets"))
        .groupBy("tag_name")
        .agg(total("vip_businesses"), F.count("business_id").alias("businesses"), total("order_sum"),
             F.sum("tickets").alias("tickets"))
    )
    order = Window.orderBy(F.col("vip_businesses").desc(), F.col("order_sum").desc())
    return ranked.withColumn("priority", F.dense_rank().over(order).cast("int"))


def ticket_load_by_business(transcripts: DataFrame, issues: DataFrame) -> DataFrame:
    load = transcripts.groupBy("business_id").agg(
        F.count_distinct("ticket_id").alias("tickets"), F.max("business_order_count").alias("business_order_count")
    )
    found = issues.where(F.col("category") != "").groupBy("business_id").agg(F.count(F.lit(1)).alias("issues"))
    return load.join(found, "business_id", "left").select(
        "business_id", "tickets", F.coalesce("issues", F.lit(0)).cast("bigint").alias("issues"), "business_order_count"
    )


def monthly_paid_revenue_by_segment(payments: DataFrame, businesses: DataFrame, segments: DataFrame) -> DataFrame:
    """Paid rows and EUR per UTC calendar month of creation and segment, whole history.

    Rows are first reduced to (business, month), which collapses the hot business on the
    map side; only then are businesses and segments joined.
    """
    per_business = (
        payments.where((F.col("status") == "paid") & F.col("business_id").isNotNull())
        .groupBy("business_id", F.trunc(utc_date(F.col("created_at")), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_eur").alias("amount_eur"))
        .join(businesses.select("business_id"), "business_id", "left_semi")
    )
    return (
        per_business.join(segments.select("business_id", "business_type"), "business_id", "left")
        .groupBy("month", "business_type")
        .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("amount_eur").cast("decimal(28,2)").alias("amount_eur"))
    )


def payment_latest_status(payments: DataFrame) -> DataFrame:
    """One current row per order: the values of its latest synced_at, and its versions."""
    return current_payments(merge_payment_versions(None, payments))


PAYMENT_STATE_SCHEMA = ("order_id bigint, business_id bigint, status string, amount_eur decimal(18,2), "
                        "created_at timestamp, synced_at timestamp, seen array<timestamp>")


def merge_payment_versions(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of extracted payment rows into the current-state table of orders.

    The state keeps, per order, the row of its latest synced_at and the set of synced_at
    values seen, so applying rows in any order or in any split of batches, repeats
    included, gives the same state.  The batch is reduced to one row per order before it
    meets the state.
    """
    latest = F.max_by(F.struct("business_id", "status", "amount_eur", "created_at", "synced_at"), F.col("synced_at"))
    new = batch.groupBy("order_id").agg(latest.alias("r"), F.collect_set("synced_at").alias("seen"))
    if state is None:
        return new.select("order_id", "r.*", "seen")
    held = state.select("order_id", F.struct("business_id", "status", "amount_eur", "created_at", "synced_at").alias("held"),
                        F.col("seen").alias("held_seen"))
    newer = F.col("held").isNull() | (F.col("r.synced_at") > F.col("held.synced_at"))
    none = F.array().cast("array<timestamp>")
    return new.join(held, "order_id", "full_outer").select(
        "order_id", F.when(newer, F.col("r")).otherwise(F.col("held")).alias("r"),
        F.array_union(F.coalesce("seen", none), F.coalesce("held_seen", none)).alias("seen"),
    ).select("order_id", "r.*", "seen")


def current_payments(state: DataFrame) -> DataFrame:
    return state.select("order_id", "business_id", "status", "amount_eur", "created_at", "synced_at",
                        F.size("seen").cast("bigint").alias("versions"))


def stage_row_counts(routes: DataFrame, transcripts: DataFrame, issues: DataFrame,
                     outcomes: DataFrame) -> DataFrame:
    """Rows per stage and segment, for run monitoring; zero counts are left out."""
    from .tickets import route_segment
    loaded = routes.groupBy(route_segment(F.col("route_file")).alias("business_type")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("routes_loaded"))
    saved = transcripts.groupBy("business_type").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "stage", F.lit("transcripts_saved"))
    analysed = issues.groupBy("business_type").agg(F.count_distinct("ticket_id").alias("rows")).withColumn(
        "stage", F.lit("tickets_analysed"))
    ok = outcomes.where(F.col("status") == "ok").select("ticket_id")
    failed = (
        transcripts.select("ticket_id", "business_type").distinct()
        .join(ok, "ticket_id", "left_anti")
        .groupBy("business_type").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("stage", F.lit("tickets_failed"))
    )
    cols = ["stage", "business_type", "rows"]
    return loaded.select(*cols).unionByName(saved.select(*cols)).unionByName(analysed.select(*cols)).unionByName(
        failed.select(*cols)).where(F.col("rows") > 0)
