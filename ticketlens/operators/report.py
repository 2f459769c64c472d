"""The issue report: per-issue rows for routed tickets, tag standardization, restart
bookkeeping against an earlier report, and the spreadsheet export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import settings
from ..functions.links import hyperlink, id_from_link
from .replies import ISSUE_FIELDS

REPORT_COLUMNS = (
    "ticket_id", "business_id", "business_type", "business_order_count", "summary",
    "raw_discovery_tags", *ISSUE_FIELDS,
)
ISSUE_ROW_COLUMNS = (
    "ticket_id", "position", "business_id", "business_type", "business_order_count",
    "summary", "raw_discovery_tags", *ISSUE_FIELDS,
)
FINAL_ROW_COLUMNS = (*ISSUE_ROW_COLUMNS, "tag_status")
GUARDED_PREFIXES = ("=", "+", "-", "@")


def transcript_per_ticket(transcripts: DataFrame) -> DataFrame:
    """One transcript per ticket: the one from its lowest line_id.

    The text is carried along only if `transcripts` has it; drop it where just the business
    columns are read, so that it is not shuffled.
    """
    columns = ["line_id", "business_id", "business_order_count", "business_type"]
    columns += [c for c in transcripts.columns if c == "cleaned_conversation"]
    return transcripts.groupBy("ticket_id").agg(F.min(F.struct(*columns)).alias("t")).select("ticket_id", "t.*")


def extract_ticket_issues(ticket_transcripts: DataFrame, issue_rows: DataFrame) -> DataFrame:
    """Issue rows of routed tickets with an ok analysis, with their business columns."""
    business = ticket_transcripts.select("ticket_id", "business_id", "business_type", "business_order_count")
    return issue_rows.join(business, "ticket_id", "inner").select(*ISSUE_ROW_COLUMNS)


def keep_tagged_rows(issues: DataFrame) -> DataFrame:
    return issues.where(F.col("raw_discovery_tags") != "")


def standardize_issue_tags(tagged: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Replace subcategory with the ticket's standard tag names; failed or missing
    tagging keeps the row with subcategory '' and tag_status 'failed'."""
    tags = subcategories.select("ticket_id", F.col("subcategory").alias("_std"), F.col("status").alias("_status"))
    ok = F.col("_status") == "ok"
    out = tagged.join(tags, "ticket_id", "left").withColumn(
        "subcategory", F.when(ok, F.col("_std")).otherwise(F.lit(""))
    ).withColumn("tag_status", F.when(ok, F.lit("ok")).otherwise(F.lit("failed")))
    return out.select(*FINAL_ROW_COLUMNS)


def ticket_ids_from_links(report: DataFrame) -> DataFrame:
    return report.select(F.col("ticket_id").alias("cell")).distinct().select(
        "cell", id_from_link(F.col("cell")).alias("ticket_id")
    )


def scan_report_rows(report: DataFrame) -> DataFrame:
    """Earlier report rows with ids parsed from their link cells and a quarantine flag."""
    ticket_id = id_from_link(F.col("ticket_id"))
    return report.select(
        ticket_id.alias("ticket_id"),
        id_from_link(F.col("business_id")).alias("business_id"),
        "business_type", "raw_discovery_tags",
        ticket_id.isNull().alias("quarantined"),
    )


def processed_ticket_ids(report: DataFrame) -> DataFrame:
    """Distinct ticket ids already present in an earlier report."""
    return report.select(id_from_link(F.col("ticket_id")).alias("ticket_id")).where(
        F.col("ticket_id").isNotNull()
    ).distinct()


def without_processed(rows: DataFrame, processed: DataFrame) -> DataFrame:
    """Rows whose ticket is not in `processed`; every row of a done ticket is skipped."""
    return rows.join(processed, "ticket_id", "left_anti")


def pending_tickets(transcripts: DataFrame, processed: DataFrame) -> DataFrame:
    tickets = transcripts.select("ticket_id", "business_type").distinct()
    return without_processed(tickets, processed)


def processed_and_present(processed: DataFrame, routes: DataFrame) -> DataFrame:
    return processed.join(routes.select("ticket_id"), "ticket_id", "left_semi")


def link_columns(issues: DataFrame, ticket_base: str = settings.TICKET_BASE_URL,
                 business_base: str = settings.BUSINESS_BASE_URL) -> DataFrame:
    pairs = issues.select("ticket_id", "business_id").distinct()
    return pairs.select(
        "ticket_id", "business_id",
        hyperlink(ticket_base, F.col("ticket_id")).alias("ticket_link"),
        F.coalesce(hyperlink(business_base, F.col("business_id")), F.lit("")).alias("business_link"),
    )


def guard_cell(col):
    """Prefix a single quote to cells a spreadsheet would read as a formula."""
    risky = F.lit(False)
    for prefix in GUARDED_PREFIXES:
        risky = risky | col.startswith(prefix)
    return F.when(risky, F.concat(F.lit("'"), col)).otherwise(col)


def export_cells(final_rows: DataFrame, ticket_base: str = settings.TICKET_BASE_URL,
                 business_base: str = settings.BUSINESS_BASE_URL) -> DataFrame:
    """Report rows as spreadsheet-ready text cells in report column order."""
    copied = [guard_cell(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in REPORT_COLUMNS[4:]]
    return final_rows.select(
        hyperlink(ticket_base, F.col("ticket_id")).alias("ticket_link"),
        F.coalesce(hyperlink(business_base, F.col("business_id")), F.lit("")).alias("business_link"),
        guard_cell(F.coalesce(F.col("business_type"), F.lit(""))).alias("business_type"),
        F.coalesce(F.col("business_order_count").cast("string"), F.lit("")).alias("business_order_count"),
        *copied,
    )
