"""Jobs of the reply and report stages: validation of logged model replies, the issue
report, tag standardization, restarts against an earlier report and the export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import settings
from ..functions.time import utc_timestamp_literal
from ..operators import forecast as fc
from ..operators import history as hs
from ..operators import insights as ins
from ..operators import named_orders as no
from ..operators import replies as rp
from ..operators import report as rr
from ..operators import taxonomy as tx
from ..operators import tickets as tk
from ..session import cut_lineage, new_run_dir
from ..sources import sinks
from .workload import Workload

TICKET_URL = settings.TICKET_BASE_URL
BUSINESS_URL = settings.BUSINESS_BASE_URL


def unwrap_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged reply of both logs without fences, outer white space or \\' escapes."""
    w = Workload(spark, base_dir)
    return rp.unwrap_responses(w.t.analysis_replies, w.t.tagging_replies)


def parse_analyses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each issue-extraction reply validated, with its summary, tags and issue count."""
    return Workload(spark, base_dir).parsed_analyses.select(
        "reply_id", "ticket_id", "attempt", "valid", "summary", "tags", "issue_count")


def enrichment_outcomes(spark: SparkSession, base_dir: str, max_attempts: int = settings.MAX_ATTEMPTS) -> DataFrame:
    """Per ticket: the first valid attempt, or a failure after all attempts."""
    w = Workload(spark, base_dir, max_attempts=max_attempts)
    return w.outcomes.select("ticket_id", "status", "attempts", "reply_id")


def drop_failed_analyses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets whose analysis failed, kept apart for a retry."""
    return rp.failed_analyses(Workload(spark, base_dir).outcomes)


def explode_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per issue of each successful analysis, or one placeholder row."""
    return Workload(spark, base_dir).issue_rows


def join_raw_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discovery tags of each successful analysis as one comma-joined text."""
    return rp.join_raw_tags(Workload(spark, base_dir).chosen)


def parse_tag_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tagging reply validated, with its comma-separated tag names."""
    return Workload(spark, base_dir).parsed_tags


def set_subcategory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticket: standard tag names of its first valid tagging reply, known and unknown."""
    return Workload(spark, base_dir).subcategories


def unknown_tag_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag names outside the taxonomy, with how many tickets got each."""
    return rp.unknown_tag_names(Workload(spark, base_dir).subcategories)


def failed_call_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model call outcomes per log and attempt number."""
    w = Workload(spark, base_dir)
    return rp.failed_call_summary(w.t.analysis_replies, w.t.tagging_replies)


def extract_ticket_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-issue report rows for routed tickets with a successful analysis."""
    return Workload(spark, base_dir).issues


def keep_tagged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue rows whose ticket has discovery tags."""
    return Workload(spark, base_dir).tagged.select("ticket_id", "position", "raw_discovery_tags")


def standardize_issue_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged issue rows with subcategory replaced by the standard tag names."""
    return Workload(spark, base_dir).final_rows


def ticket_ids_from_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket id of each distinct ticket cell of the earlier report."""
    return rr.ticket_ids_from_links(Workload(spark, base_dir).t.prior_report)


def processed_ticket_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets already present in the earlier report."""
    return Workload(spark, base_dir).processed


def scan_report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier report rows with parsed ids and a quarantine flag."""
    return rr.scan_report_rows(Workload(spark, base_dir).t.prior_report)


def pending_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transcript tickets not yet in the earlier report."""
    w = Workload(spark, base_dir)
    return rr.pending_tickets(w.transcripts, w.processed)


def pending_issue_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged issue rows of tickets not yet in the earlier report."""
    w = Workload(spark, base_dir)
    return rr.without_processed(w.tagged, w.processed).select("ticket_id", "position")


def processed_and_present(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets both already reported and listed in the current routes."""
    w = Workload(spark, base_dir)
    return rr.processed_and_present(w.processed, w.t.ticket_routes)


def resume_issue_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue rows of tickets not already in the earlier report."""
    w = Workload(spark, base_dir)
    return rr.without_processed(w.issues, w.processed).select(*rr.ISSUE_ROW_COLUMNS)


def resume_tag_standardization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardized rows of tickets not already in the earlier report."""
    w = Workload(spark, base_dir)
    return rr.without_processed(w.final_rows, w.processed).select(*rr.FINAL_ROW_COLUMNS)


def link_columns(spark: SparkSession, base_dir: str, ticket_base: str = TICKET_URL,
                 business_base: str = BUSINESS_URL) -> DataFrame:
    """Hyperlink formulas for each reported (ticket, business)."""
    return rr.link_columns(Workload(spark, base_dir).issues, ticket_base, business_base)


def scan_taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tag list flattened to one row per example phrase."""
    return tx.scan_taxonomy(Workload(spark, base_dir).t.taxonomy)


def taxonomy_phrase_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Example phrases repeated within a tag or shared between tags."""
    return tx.taxonomy_phrase_conflicts(Workload(spark, base_dir).t.taxonomy)


def standardize_tags_by_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offline tagging: standard tags whose example phrases equal a discovery tag."""
    w = Workload(spark, base_dir)
    return tx.standardize_tags_by_phrases(w.chosen, w.t.taxonomy)


def tagging_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One tagging request per distinct summary and tag text."""
    w = Workload(spark, base_dir)
    return tx.tagging_prompts(w.tagged, w.t.taxonomy)


def recurring_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickets and businesses per standard tag, category and segment."""
    return ins.recurring_issues(issue_report_end_to_end(spark, base_dir))


def recurring_issues_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickets and businesses per standard tag and month the ticket was created."""
    w = Workload(spark, base_dir)
    return ins.recurring_issues_by_month(w.final_rows, tk.ticket_created(w.t.ticket_export))


def issue_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a standard tag is reported far more often than in the four weeks before."""
    w = Workload(spark, base_dir)
    return ins.issue_spikes(w.final_rows, tk.first_export_created(w.t.ticket_export))


def forecast_issue_tickets(spark: SparkSession, base_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """How many tickets each standard tag will bring on each of the `days` days from `as_of` on."""
    w = Workload(spark, base_dir)
    return fc.forecast_tickets(ins.tickets_per_day(w.final_rows, tk.first_export_created(w.t.ticket_export)), as_of, days)


def suggest_past_resolutions(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """For every open ticket, the solved tickets most like it and how they were resolved."""
    w = Workload(spark, base_dir)
    return hs.suggest_past_resolutions(hs.latest_tickets(w.t.ticket_export), w.issue_rows, k)


def resolution_times_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long merchants wait for a first answer and for a solution, per standard tag and segment."""
    w = Workload(spark, base_dir)
    return hs.resolution_times(hs.latest_tickets(w.t.ticket_export), ins.report_tags(w.final_rows))


def run_merchant_dashboard(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write each merchant's issue history to `out_dir`, replacing an earlier one, and return it.

    Rows are stored by business, so a reader who asks for one skips the files and row groups of the others.
    """
    w = Workload(spark, base_dir)
    rows = hs.merchant_dashboard(hs.latest_tickets(w.t.ticket_export), ins.report_tags(w.final_rows))
    sinks.write_table(rows.repartitionByRange("business_id").sortWithinPartitions("business_id", "tag_name"), out_dir)
    return spark.read.parquet(out_dir)


def merchant_issue_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each merchant's issue history: problems reported, open or back again, and how common they are."""
    return run_merchant_dashboard(spark, base_dir, new_run_dir(spark, "merchant-dashboard"))


def link_tickets_to_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment orders that merchants name in their tickets, with each order's current state."""
    w = Workload(spark, base_dir)
    return no.link_tickets_to_orders(w.tickets, w.first_routes, w.t.payments)


def review_taxonomy_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Example phrases of the taxonomy against the tags that tickets really get."""
    w = Workload(spark, base_dir)
    return tx.review_phrases(w.chosen, w.subcategories, w.t.taxonomy)


def issue_revenue_impact(spark: SparkSession, base_dir: str, as_of=settings.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per standard tag, the paid revenue of businesses before and after they first reported it.

    A report counts only if all days after it have passed by `as_of`, a date or a UTC datetime.
    """
    w = Workload(spark, base_dir)
    latest = as_of if isinstance(as_of, dt.datetime) else dt.datetime.combine(as_of, dt.time())
    created = tk.first_export_created(w.t.ticket_export).where(F.col("created_at") <= utc_timestamp_literal(latest - dt.timedelta(days)))
    first = ins.report_tags(w.final_rows).where(F.col("business_id").isNotNull()).select("ticket_id", "tag_name", "business_id").join(created, "ticket_id") \
        .groupBy("tag_name", "business_id").agg(F.min("created_at").alias("reported_at"))
    paid = ins.payment_latest_status(w.payments_by_order).where(F.col("status") == "paid")
    return hs.revenue_impact(cut_lineage(first, "first-reports"), paid, days, w.payment_parts)


def prioritize_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard tags ranked by VIPs affected, then by affected order volume."""
    return ins.prioritize_issues(issue_report_end_to_end(spark, base_dir))


def approx_distinct_tickets_per_tag(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct tickets and businesses per standard tag."""
    tagged = ins.report_tags(issue_report_end_to_end(spark, base_dir))
    return tagged.groupBy("tag_name").agg(
        F.approx_count_distinct("ticket_id", rsd).alias("tickets"),
        F.approx_count_distinct("business_id", rsd).alias("businesses"),
    )


def category_share_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue categories per segment with their share of the segment's analysed tickets."""
    return ins.category_share_by_segment(Workload(spark, base_dir).issues)


def ticket_load_by_business(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed tickets and technical issues per business, with its order count."""
    w = Workload(spark, base_dir)
    return ins.ticket_load_by_business(w.transcripts, w.issues)


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows loaded, saved, analysed and failed per stage and segment."""
    w = Workload(spark, base_dir)
    return ins.stage_row_counts(w.t.ticket_routes, w.transcripts, w.issues, w.outcomes)


def export_report_csv(spark: SparkSession, base_dir: str, ticket_base: str = TICKET_URL,
                      business_base: str = BUSINESS_URL) -> DataFrame:
    """The final report as spreadsheet-ready text cells."""
    return rr.export_cells(issue_report_end_to_end(spark, base_dir), ticket_base, business_base)


def write_report_export(spark: SparkSession, base_dir: str, out_dir: str, ticket_base: str = TICKET_URL,
                        business_base: str = BUSINESS_URL) -> DataFrame:
    """Write the final report's cells as CSV with a header to `out_dir`, replacing an earlier export.

    The cells are stored first, so the returned table and the CSV hold the same rows.
    """
    cells = cut_lineage(export_report_csv(spark, base_dir, ticket_base, business_base), "report-cells")
    sinks.write_report_csv(cells, out_dir)
    return cells


def report_export_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final report written as CSV in a fresh run folder; returns the written cells."""
    return write_report_export(spark, base_dir, new_run_dir(spark, "report-csv"))


def issue_report_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final standardized issue report, all stages composed in one lazy plan."""
    return Workload(spark, base_dir).final_rows


ISSUE_TABLE_SCHEMA = ", ".join(
    f"{c} {'bigint' if c in ('ticket_id', 'business_id', 'business_order_count') else 'int' if c == 'position' else 'string'}"
    for c in rr.ISSUE_ROW_COLUMNS
)
FINAL_TABLE_SCHEMA = ISSUE_TABLE_SCHEMA + ", tag_status string"
FAILURES_SCHEMA = "ticket_id bigint, attempts int, last_error string"
STAGE_COUNTS_SCHEMA = "stage string, loaded bigint, saved bigint, skipped bigint"


def run_issue_report(spark: SparkSession, base_dir: str, out_dir: str, export: DataFrame | None = None) -> dict:
    """Run every stage, writing each result, restartable without losing or repeating tickets.

    Stages and their outputs under `out_dir`:
      parsed_lines/  every export line parsed once, with its rejection reason (replaced)
      quarantine/    export lines that yield no ticket (replaced each run)
      transcripts/   routed transcripts partitioned by segment (replaced each run)
      raw_replies/   the reply logs as read, stored before any parsing
      parsed_replies/ the analysis log parsed once; failures and issues both read it (replaced)
      failures/      tickets whose analysis failed, with attempts and last error (replaced)
      issues/        committed runs of issue rows; tickets already there are skipped
      report/        committed runs of standardized rows; tickets already there are skipped
      unknown_tags/  tag names that the taxonomy lacks, with their tickets (replaced)
      stage_counts/  committed runs of rows loaded, saved and skipped by each stage
    All rows of a ticket are written in the same run, so a stop never splits a ticket.
    `export` replaces the helpdesk export table (for a run over part of it).
    """
    w = Workload(spark, base_dir)
    export_lines = export if export is not None else w.t.ticket_export
    # Parse every line once; quarantine and transcripts both read the parsed table.
    sinks.write_table(tk.parse_export_lines(export_lines), f"{out_dir}/parsed_lines")
    parsed_lines = spark.read.parquet(f"{out_dir}/parsed_lines")
    sinks.write_table(parsed_lines.where(F.col("reason").isNotNull()).select(
        "line_id", "export_file", "reason", "line"), f"{out_dir}/quarantine")
    tickets = parsed_lines.where(F.col("reason").isNull()).select("line_id", "ticket_id", "requester_id", "comments")
    sinks.write_partitioned(tk.build_transcripts(tickets, w.first_routes), f"{out_dir}/transcripts", "business_type")
    transcripts = spark.read.parquet(f"{out_dir}/transcripts")

    sinks.write_table(w.t.analysis_replies, f"{out_dir}/raw_replies/analysis")
    sinks.write_table(w.t.tagging_replies, f"{out_dir}/raw_replies/tagging")
    sinks.write_table(rp.parse_analyses(spark.read.parquet(f"{out_dir}/raw_replies/analysis")), f"{out_dir}/parsed_replies")
    parsed = spark.read.parquet(f"{out_dir}/parsed_replies")
    outcomes = rp.attempt_outcomes(parsed, w.max_attempts)
    per_ticket = rr.transcript_per_ticket(transcripts)
    failures = outcomes.where(F.col("status") == "failed").join(
        per_ticket.select("ticket_id"), "ticket_id", "left_semi").select("ticket_id", "attempts", "last_error")
    sinks.write_table(failures, f"{out_dir}/failures")

    done_issues = sinks.read_runs(spark, f"{out_dir}/issues", ISSUE_TABLE_SCHEMA).select("ticket_id").distinct()
    issues = rr.extract_ticket_issues(per_ticket, rp.explode_issues(rp.chosen_analyses(parsed, w.max_attempts)))
    issues_seen, final_seen = Observation(), Observation()
    new_issues = rr.without_processed(issues.observe(issues_seen, F.count(F.lit(1)).alias("n")), done_issues)
    issue_run = sinks.append_run(new_issues, f"{out_dir}/issues")
    all_issues = sinks.read_runs(spark, f"{out_dir}/issues", ISSUE_TABLE_SCHEMA).select(*rr.ISSUE_ROW_COLUMNS)

    tagging = rp.parse_tag_names(spark.read.parquet(f"{out_dir}/raw_replies/tagging"))
    subcategories = rp.set_subcategory(rp.first_tag_reply(tagging, w.max_attempts), w.t.taxonomy)
    done_report = sinks.read_runs(spark, f"{out_dir}/report", FINAL_TABLE_SCHEMA).select("ticket_id").distinct()
    final = rr.standardize_issue_tags(rr.keep_tagged_rows(all_issues), subcategories)
    new_final = rr.without_processed(final.observe(final_seen, F.count(F.lit(1)).alias("n")), done_report)
    report_run = sinks.append_run(new_final, f"{out_dir}/report")
    sinks.write_table(rp.unknown_tag_names(subcategories), f"{out_dir}/unknown_tags")

    def run_rows(table, run_id):
        return spark.read.parquet(f"{out_dir}/{table}/run_id={run_id}").count()

    saved = {"transcripts": transcripts.count(), "issues": run_rows("issues", issue_run), "report": run_rows("report", report_run)}
    loaded = {"transcripts": parsed_lines.count(), "issues": issues_seen.get.get("n", 0), "report": final_seen.get.get("n", 0)}
    sinks.append_run(spark.createDataFrame(
        [(stage, loaded[stage], n, loaded[stage] - n) for stage, n in saved.items()], STAGE_COUNTS_SCHEMA),
        f"{out_dir}/stage_counts", report_run)
    return {
        "quarantined": spark.read.parquet(f"{out_dir}/quarantine").count(),
        "transcripts_saved": saved["transcripts"],
        "failed_tickets": spark.read.parquet(f"{out_dir}/failures").count(),
        "issue_rows_added": saved["issues"],
        "report_rows_added": saved["report"],
    }


def read_final_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_runs(spark, f"{out_dir}/report", FINAL_TABLE_SCHEMA).select(*rr.FINAL_ROW_COLUMNS)


def issue_report_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final report produced by running and writing every stage in a fresh run
    folder under the cluster's shared folder, then reading the committed report back."""
    out_dir = new_run_dir(spark, "issue-report")
    run_issue_report(spark, base_dir, out_dir)
    return read_final_report(spark, out_dir)


def run_resumed_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run all stages for the tickets that an earlier report lacks, and account for everything loaded.

    Writes `parsed_lines/`, `transcripts/`, `extracted/` (issue rows of all tickets), `issues/` and
    `report/` (rows of new tickets) and `ledger/`: per stage what was loaded, saved, skipped and
    failed, counted in the written tables. Extraction counts tickets, the other stages rows.
    """
    w = Workload(spark, base_dir)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        sinks.write_table(rows, f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    processed = stored(w.processed, "processed")
    lines = stored(tk.parse_export_lines(w.t.ticket_export), "parsed_lines")
    accepted = lines.where(F.col("reason").isNull())
    transcripts = stored(tk.build_transcripts(accepted.select("line_id", "ticket_id", "requester_id", "comments"), w.first_routes), "transcripts")
    extracted = stored(rr.extract_ticket_issues(rr.transcript_per_ticket(transcripts.drop("cleaned_conversation")), w.issue_rows), "extracted")
    issues = stored(rr.without_processed(extracted, processed), "issues")
    report = stored(rr.standardize_issue_tags(rr.keep_tagged_rows(issues), w.subcategories), "report")

    n_lines, n_accepted, n_transcripts = lines.count(), accepted.count(), transcripts.count()
    tickets = transcripts.select("ticket_id").distinct()
    n_tickets, n_done = tickets.count(), tickets.join(processed, "ticket_id", "left_semi").count()
    n_new = issues.select("ticket_id").distinct().count()
    n_extracted, n_report = extracted.count(), report.count()
    return stored(spark.createDataFrame([
        ("transcripts", n_lines, n_transcripts, n_accepted - n_transcripts, n_lines - n_accepted),
        ("extraction", n_tickets, n_new, n_done, n_tickets - n_done - n_new),
        ("standardization", n_extracted, n_report, n_extracted - n_report, 0),
    ], "stage string, loaded bigint, saved bigint, skipped bigint, failed bigint"), "ledger")


def run_stage_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a resumed run in a fresh folder loaded, saved, skipped and failed at each stage."""
    return run_resumed_report(spark, base_dir, new_run_dir(spark, "resumed-report"))


def run_resume_issue_extraction(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Resume extraction after a stop, against an earlier report export.

    Reads the earlier report once and stores its parsed rows; rows whose ticket cell has
    no id go to `report_quarantine/`; issue rows of tickets not already reported are
    appended as one committed run of `issues/`, skipping tickets an earlier resume
    already wrote.
    """
    w = Workload(spark, base_dir)
    sinks.write_table(rr.scan_report_rows(w.t.prior_report), f"{out_dir}/prior_report")
    prior = spark.read.parquet(f"{out_dir}/prior_report")
    sinks.write_table(prior.where(F.col("quarantined")), f"{out_dir}/report_quarantine")
    done = prior.where(~F.col("quarantined")).select("ticket_id").distinct()
    written = sinks.read_runs(spark, f"{out_dir}/issues", ISSUE_TABLE_SCHEMA).select("ticket_id").distinct()
    new_rows = rr.without_processed(rr.without_processed(w.issues, done), written).select(*rr.ISSUE_ROW_COLUMNS)
    run_id = sinks.append_run(new_rows, f"{out_dir}/issues")
    return {
        "report_rows_quarantined": spark.read.parquet(f"{out_dir}/report_quarantine").count(),
        "issue_rows_added": spark.read.parquet(f"{out_dir}/issues/run_id={run_id}").count(),
    }


def run_resume_tag_standardization(spark: SparkSession, base_dir: str, out_dir: str) -> int:
    """Resume tagging after a stop, against an earlier report export; returns the rows added.

    Standardized rows of tickets that neither the earlier report nor an earlier resume has are
    appended as one committed run of `report/`.
    """
    written = sinks.read_runs(spark, f"{out_dir}/report", FINAL_TABLE_SCHEMA).select("ticket_id").distinct()
    new_rows = rr.without_processed(resume_tag_standardization(spark, base_dir), written)
    run_id = sinks.append_run(new_rows, f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report/run_id={run_id}").count()
