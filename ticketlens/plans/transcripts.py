"""Jobs of the ticket stage: export parsing, quarantine, cleaning, routing, transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings
from ..operators import directory as dr
from ..operators import tickets as tk
from ..session import cut_lineage, new_run_dir
from ..sources import files, sinks
from .workload import Workload


def scan_ticket_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted tickets of the helpdesk export with their ordered comments."""
    return Workload(spark, base_dir).tickets


def quarantine_ticket_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines that yield no ticket, with the reason."""
    return tk.quarantine_ticket_lines(Workload(spark, base_dir).t.ticket_export)


def clean_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comment body with markup and surplus blank lines removed."""
    return tk.clean_messages(Workload(spark, base_dir).tickets)


def label_speakers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surviving comments labelled as merchant or agent messages."""
    return tk.label_speakers(Workload(spark, base_dir).tickets)


def drop_empty_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted line: comments present and comments kept."""
    return tk.drop_empty_comments(Workload(spark, base_dir).tickets)


def assemble_transcript(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted line's messages joined into one transcript."""
    return tk.assemble_transcript(Workload(spark, base_dir).tickets)


def scan_segment_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment route rows with the segment taken from the file name."""
    return tk.scan_segment_routes(Workload(spark, base_dir).t.ticket_routes)


def first_route_per_ticket(spark: SparkSession, base_dir: str) -> DataFrame:
    """One route per ticket by segment priority, then row order."""
    return Workload(spark, base_dir).first_routes


def input_ticket_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listed ticket ids with their row and segment counts."""
    return tk.input_ticket_ids(Workload(spark, base_dir).t.ticket_routes)


def route_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickets routed, unrouted and listed but never exported."""
    w = Workload(spark, base_dir)
    return tk.route_coverage(w.tickets, w.first_routes)


def duplicate_ticket_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets exported on several lines, and how many distinct texts they have."""
    return tk.duplicate_ticket_exports(Workload(spark, base_dir).t.ticket_export)


def build_ticket_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speaker-labelled transcripts of routed ticket lines, with business and segment."""
    return Workload(spark, base_dir).transcripts


def scan_transcript_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment transcripts written as JSON arrays and read back, as the extraction stage gets them."""
    folder = new_run_dir(spark, "transcript-json")
    sinks.write_transcript_json(cut_lineage(build_ticket_transcripts(spark, base_dir), "transcripts"), folder)
    return files.scan_transcript_json(spark, folder)


def match_tickets_to_businesses(spark: SparkSession, base_dir: str, as_of=settings.DEFAULT_AS_OF) -> DataFrame:
    """Route rows produced from the directory: requester e-mail to claiming business."""
    w = Workload(spark, base_dir, as_of)
    contacts = dr.contact_rows(w.segments, w.t.businesses, w.roles, w.vip_domain_users)
    return tk.requester_routes(w.tickets, w.t.users, contacts)


def run_ticket_transcripts(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Parse, quarantine, route and write transcripts partitioned by segment.

    Parses every line once into `parsed_lines/`, then writes `quarantine/` (rejected
    lines with their text and reason) and `transcripts/` (partitioned by business_type),
    each replacing earlier output, and returns the rows loaded and saved per segment,
    counted from what was written.
    """
    w = Workload(spark, base_dir)
    sinks.write_table(tk.parse_export_lines(w.t.ticket_export), f"{out_dir}/parsed_lines")
    parsed = spark.read.parquet(f"{out_dir}/parsed_lines")
    sinks.write_table(parsed.where(F.col("reason").isNotNull()).select("line_id", "export_file", "reason", "line"),
                      f"{out_dir}/quarantine")
    tickets = parsed.where(F.col("reason").isNull()).select("line_id", "ticket_id", "requester_id", "comments")
    sinks.write_partitioned(tk.build_transcripts(tickets, w.first_routes), f"{out_dir}/transcripts", "business_type")
    saved = spark.read.parquet(f"{out_dir}/transcripts")
    loaded = tk.scan_segment_routes(w.t.ticket_routes).groupBy("business_type").count()
    return {
        "routes_loaded": {r["business_type"]: r["count"] for r in loaded.collect()},
        "transcripts_saved": {r["business_type"]: r["count"] for r in saved.groupBy("business_type").count().collect()},
        "quarantined": spark.read.parquet(f"{out_dir}/quarantine").count(),
    }
