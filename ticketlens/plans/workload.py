"""The stages of the workload over one folder of input tables, built lazily and shared.

A `Workload` names every intermediate result once; jobs pick the pieces they need.
The DataFrames are lazy, so only what a job uses is planned, and a piece used twice in
one plan is one subtree that Spark's exchange reuse computes once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import settings
from ..operators import categories as ct
from ..operators import directory as dr
from ..operators import replies as rp
from ..operators import report as rr
from ..operators import segments as sg
from ..operators import tickets as tk
from ..session import cut_lineage
from ..sources.tables import Tables

PAYMENTS_PER_TASK = 1_000_000


class Workload:
    def __init__(self, spark: SparkSession, base_dir: str, as_of=settings.DEFAULT_AS_OF,
                 lookback_months: int = settings.LOOKBACK_MONTHS, vip_count: int = settings.VIP_COUNT,
                 max_attempts: int = settings.MAX_ATTEMPTS, tables: Tables | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.as_of = as_of
        self.lookback_months = lookback_months
        self.vip_count = vip_count
        self.max_attempts = max_attempts
        self.t = tables or Tables(spark, base_dir)
        self._revenue_stored = False

    # --- segments -------------------------------------------------------------------
    @cached_property
    def revenue(self) -> DataFrame:
        """Paid window count and EUR per business id (ids without a business included)."""
        return sg.revenue_by_business(self.t.payments, self.as_of, self.lookback_months)

    @cached_property
    def payment_parts(self) -> int:
        """Tasks to divide payments among when they are sorted; a task's memory then does not grow with the table."""
        return 1 + self.t.payments.count() // PAYMENTS_PER_TASK

    @cached_property
    def payments_by_order(self) -> DataFrame:
        """Payments with all versions of an order in one task, not sorted by the files' tasks first."""
        return self.t.payments.repartition(self.payment_parts, "order_id")

    @cached_property
    def stored_revenue(self) -> DataFrame:
        """`revenue` computed once and stored: the VIP ranking and the order counts of
        the segments both read it, so payments are scanned once for both."""
        if self._revenue_stored:
            return self.revenue
        return cut_lineage(self.revenue, "revenue")

    @cached_property
    def business_revenue(self) -> DataFrame:
        """Revenue of known businesses with their e-mail."""
        return self.stored_revenue.join(self.t.businesses.select("business_id", "email"), "business_id", "inner").select(
            "business_id", "email", "order_count", "total_amount_eur")

    def use_revenue(self, revenue: DataFrame) -> None:
        """Use a stored copy of `revenue`, so later stages read it instead of payments."""
        self.__dict__["revenue"] = revenue
        self._revenue_stored = True

    @cached_property
    def vips(self) -> DataFrame:
        """The VIP segment, stored once (at most k rows): every later stage that needs
        it reads the stored rows instead of ranking the businesses again."""
        return cut_lineage(sg.vip_top_k(self.business_revenue, self.vip_count), "vips")

    @cached_property
    def segments(self) -> DataFrame:
        """One segment per business, stored once: the directory, the role lists and the
        revenue reports all join it."""
        return cut_lineage(sg.business_segments(self.t.businesses, self.stored_revenue, self.vips), "segments")

    # --- directory ------------------------------------------------------------------
    @cached_property
    def roles(self) -> DataFrame:
        return dr.business_roles(self.t.business_users, self.t.users, self.t.businesses)

    @cached_property
    def role_lists(self) -> DataFrame:
        return dr.role_emails_by_business(self.roles, self.segments)

    @cached_property
    def valid_users(self) -> DataFrame:
        return dr.valid_user_emails(self.t.users)

    @cached_property
    def vip_domain_users(self) -> DataFrame:
        return dr.vip_domain_users(self.vips, self.valid_users)

    @cached_property
    def vip_lists(self) -> DataFrame:
        return dr.merge_vip_emails(self.vips, self.role_lists, self.vip_domain_users)

    @cached_property
    def directory(self) -> DataFrame:
        return dr.build_directory(self.segments, self.t.businesses, self.vips, self.role_lists, self.vip_lists)

    # --- tickets --------------------------------------------------------------------
    @cached_property
    def tickets(self) -> DataFrame:
        return tk.scan_ticket_jsonl(self.t.ticket_export)

    @cached_property
    def first_routes(self) -> DataFrame:
        return tk.first_route_per_ticket(self.t.ticket_routes)

    @cached_property
    def transcripts(self) -> DataFrame:
        return tk.build_transcripts(self.tickets, self.first_routes)

    @cached_property
    def ticket_transcripts(self) -> DataFrame:
        return rr.transcript_per_ticket(self.transcripts)

    # --- replies and report ---------------------------------------------------------
    @cached_property
    def parsed_analyses(self) -> DataFrame:
        return rp.parse_analyses(self.t.analysis_replies)

    @cached_property
    def outcomes(self) -> DataFrame:
        return rp.attempt_outcomes(self.parsed_analyses, self.max_attempts)

    @cached_property
    def chosen(self) -> DataFrame:
        return rp.chosen_analyses(self.parsed_analyses, self.max_attempts)

    @cached_property
    def issue_rows(self) -> DataFrame:
        return rp.explode_issues(self.chosen)

    @cached_property
    def categories(self) -> DataFrame:
        """The issue classifier, trained on the logged analyses."""
        return cut_lineage(ct.train_categories(self.issue_rows, ct.issue_text()), "categories")

    @cached_property
    def issues(self) -> DataFrame:
        routed = rr.transcript_per_ticket(self.transcripts.drop("cleaned_conversation"))
        return rr.extract_ticket_issues(routed, self.issue_rows)

    @cached_property
    def tagged(self) -> DataFrame:
        return rr.keep_tagged_rows(self.issues)

    @cached_property
    def parsed_tags(self) -> DataFrame:
        return rp.parse_tag_names(self.t.tagging_replies)

    @cached_property
    def subcategories(self) -> DataFrame:
        return rp.set_subcategory(rp.first_tag_reply(self.parsed_tags, self.max_attempts), self.t.taxonomy)

    @cached_property
    def final_rows(self) -> DataFrame:
        return rr.standardize_issue_tags(self.tagged, self.subcategories)

    @cached_property
    def processed(self) -> DataFrame:
        return rr.processed_ticket_ids(self.t.prior_report)
