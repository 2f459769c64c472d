"""Jobs of the warehouse stage: segments, revenue and the merchant contact directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings
from ..operators import activity as ac
from ..operators import directory as dr
from ..operators import insights as ins
from ..operators import segments as sg
from ..session import cut_lineage, new_run_dir
from ..sources import sinks
from .workload import Workload

AS_OF = settings.DEFAULT_AS_OF


def paid_orders_in_window(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Paid payment rows of known businesses created since the window start."""
    w = Workload(spark, base_dir, as_of)
    return sg.paid_orders_in_window(w.t.payments, w.t.businesses, as_of)


def business_revenue(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Paid window order count and EUR sum per business with paid orders."""
    return Workload(spark, base_dir, as_of).business_revenue


def business_groups(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Businesses connected through shared team members, with each group's size and paid revenue."""
    w = Workload(spark, base_dir, as_of)
    return sg.business_groups(w.t.businesses, w.roles, w.business_revenue)


def predict_silent_businesses(spark: SparkSession, base_dir: str, as_of=AS_OF, horizon: int = 60) -> DataFrame:
    """The chance that an active business has no paid order in the `horizon` days from `as_of` on.

    `as_of` is a date or a UTC datetime.
    """
    w = Workload(spark, base_dir)
    moment = as_of if isinstance(as_of, dt.datetime) else dt.datetime.combine(as_of, dt.time())
    return ac.silence_risks(w.t.payments, w.t.businesses, moment, horizon)


def vip_top_k(spark: SparkSession, base_dir: str, as_of=AS_OF, k: int = settings.VIP_COUNT) -> DataFrame:
    """The k businesses with the largest paid EUR sum: the VIP segment, ranked."""
    return Workload(spark, base_dir, as_of, vip_count=k).vips


def business_segments(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Each business in exactly one segment, with its paid window order count."""
    return Workload(spark, base_dir, as_of).segments


def segment_sizes(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Businesses and paid orders per segment, plus a total row."""
    return sg.segment_sizes(Workload(spark, base_dir, as_of).segments)


def dormant_verified_count(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Verified live businesses without a paid window order, VIPs not removed."""
    w = Workload(spark, base_dir, as_of)
    return sg.dormant_verified_count(w.t.businesses, w.revenue)


def exclude_vips(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Status segments before and after VIP precedence."""
    w = Workload(spark, base_dir, as_of)
    return sg.exclude_vips(w.t.businesses, w.vips)


def segment_order_counts(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Paid window order count of every live business with a status, 0 when none."""
    w = Workload(spark, base_dir, as_of)
    return sg.segment_order_counts(w.t.businesses, w.revenue)


def orders_with_business(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment row with its business record."""
    w = Workload(spark, base_dir)
    return sg.orders_with_business(w.t.payments, w.t.businesses)


def business_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memberships with role, member e-mail and business e-mail."""
    return Workload(spark, base_dir).roles


def role_emails_by_business(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Ordered member e-mails of each vip, verified or previously verified business."""
    return Workload(spark, base_dir, as_of).role_lists


def email_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domain of every user and business address."""
    w = Workload(spark, base_dir)
    return dr.email_domains(w.t.users, w.t.businesses)


def valid_user_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live users with an address containing '@', and its domain."""
    return Workload(spark, base_dir).valid_users


def vip_domains(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Distinct VIP main-address domains with their VIP counts."""
    return dr.vip_domains(Workload(spark, base_dir, as_of).vips)


def vip_domain_users(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Live users on a VIP's main-address domain, one row per (VIP, user)."""
    return Workload(spark, base_dir, as_of).vip_domain_users


def emails_by_domain(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Sorted e-mails of the live users on each VIP domain."""
    w = Workload(spark, base_dir, as_of)
    return dr.emails_by_domain(w.vips, w.valid_users)


def merge_vip_emails(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Each VIP's contact list: role e-mails, then new domain e-mails."""
    return Workload(spark, base_dir, as_of).vip_lists


def build_business_directory(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """The merchant contact directory, one record per segmented business."""
    return Workload(spark, base_dir, as_of).directory


def contact_email_stats(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Total and mean contact e-mails per contact segment of the directory."""
    return dr.contact_email_stats(Workload(spark, base_dir, as_of).directory)


def verification_dates(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Verification date of each directory business as ISO-8601 text."""
    return dr.verification_dates(Workload(spark, base_dir, as_of).directory)


def directory_json_lines(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """The directory as one JSON object per business."""
    return dr.directory_json_lines(Workload(spark, base_dir, as_of).directory)


def run_business_directory(spark: SparkSession, base_dir: str, out_dir: str, as_of=AS_OF) -> dict:
    """Build the directory and write it, replacing any earlier one.

    Writes `revenue/` (paid window totals per business), `directory/` (Parquet) and
    `directory_json/` (one JSON object per line, keyed by business id), then reports segment sizes and contact e-mail totals, computed from
    the written table rather than by recomputing the plan.
    """
    w = Workload(spark, base_dir, as_of)
    # Payments, the largest input, are aggregated once per business and stored; the
    # VIP ranking and the order counts both read that small table.
    sinks.write_table(w.revenue, f"{out_dir}/revenue")
    w.use_revenue(spark.read.parquet(f"{out_dir}/revenue"))
    sinks.write_table(w.directory, f"{out_dir}/directory")
    written = spark.read.parquet(f"{out_dir}/directory")
    keyed = dr.directory_json_lines(written).select(
        F.concat(F.lit('{"'), F.col("business_id").cast("string"), F.lit('": '), F.col("json"), F.lit("}")).alias("v")
    )
    sinks.write_text_column(keyed, "v", f"{out_dir}/directory_json")
    sizes = {r["business_type"]: (r["businesses"], r["paid_orders"])
             for r in sg.segment_sizes(written).collect()}
    stats = {r["business_type"]: (r["businesses"], r["total_emails"], r["mean_emails"])
             for r in dr.contact_email_stats(written).collect()}
    return {"segment_sizes": sizes, "contact_email_stats": stats}


def directory_segment_changes(spark: SparkSession, base_dir: str, a1=settings.DEFAULT_EARLIER_AS_OF,
                              a2=AS_OF) -> DataFrame:
    """Businesses whose segment differs between directory dates a1 and a2."""
    before = Workload(spark, base_dir, a1).segments
    after = Workload(spark, base_dir, a2).segments
    return dr.segment_changes(before, after)


def run_directory_refresh(spark: SparkSession, base_dir: str, table_path: str, as_of=AS_OF) -> DataFrame:
    """Bring the stored directory at `table_path` to `as_of` and return the applied differences.

    The first run finds an empty directory and adds every business.
    """
    stored = sinks.read_current(spark, table_path, dr.DIRECTORY_SCHEMA)
    changes = cut_lineage(dr.directory_changes(stored, Workload(spark, base_dir, as_of).directory), "directory-changes")
    sinks.replace_current(dr.apply_directory_changes(stored, changes), table_path)
    return changes


def refresh_business_directory(spark: SparkSession, base_dir: str, a1=settings.DEFAULT_EARLIER_AS_OF,
                               a2=AS_OF) -> DataFrame:
    """Differences that bring a stored directory from date a1 to date a2, after applying them."""
    table_path = new_run_dir(spark, "directory")
    run_directory_refresh(spark, base_dir, table_path, a1)
    return run_directory_refresh(spark, base_dir, table_path, a2)


def monthly_paid_revenue_by_segment(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Paid rows and EUR per month of creation and segment, whole history."""
    w = Workload(spark, base_dir, as_of)
    return ins.monthly_paid_revenue_by_segment(w.t.payments, w.t.businesses, w.segments)


def merge_payments(spark: SparkSession, payments: DataFrame, table_path: str) -> DataFrame:
    """Merge newly extracted payment rows into the stored table of current orders; returns its rows."""
    state = sinks.read_current(spark, table_path, ins.PAYMENT_STATE_SCHEMA)
    sinks.replace_current(ins.merge_payment_versions(None if state.isEmpty() else state, payments), table_path)
    return ins.current_payments(sinks.read_current(spark, table_path, ins.PAYMENT_STATE_SCHEMA))


def payment_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per order from its re-extracted versions, merged into a fresh table."""
    return merge_payments(spark, Workload(spark, base_dir).payments_by_order, new_run_dir(spark, "payments"))


def approx_order_amount_quantiles(spark: SparkSession, base_dir: str, as_of=AS_OF,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile paid amount per segment.

    percentile_approx keeps a bounded sketch per group (rank error 1/accuracy), so a
    segment of any size is summarized without sorting its amounts.
    """
    w = Workload(spark, base_dir, as_of)
    rows = sg.paid_orders_in_window(w.t.payments, w.t.businesses, as_of).where(F.col("amount_eur").isNotNull())
    q = F.percentile_approx("amount_eur", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.join(w.segments.select("business_id", "business_type"), "business_id", "inner")
        .groupBy("business_type").agg(q.alias("q"))
        .select("business_type", *[F.col("q")[i].cast("decimal(18,2)").alias(n) for i, n in
                                   enumerate(("p50", "p90", "p99"))])
    )


def approx_paid_heavy_hitters(spark: SparkSession, base_dir: str, as_of=AS_OF, share: float = 0.01) -> DataFrame:
    """Businesses holding at least `share` of all paid window orders.

    Counts per business come from a partially aggregated group-by (exact, so well inside
    the allowed error); the total is a scalar subquery, so no row is broadcast or
    collected to compare against it.
    """
    w = Workload(spark, base_dir, as_of)
    paid = sg.paid_orders_in_window(w.t.payments, w.t.businesses, as_of)
    counts = paid.groupBy("business_id").agg(F.count(F.lit(1)).alias("est_orders"))
    total = counts.agg(F.sum("est_orders")).scalar()
    return counts.where(F.col("est_orders") >= F.lit(share) * total)
