"""Restart and end-to-end invariants of the issue report over the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from ticketlens.operators import report as rr
from ticketlens.plans import issues as ij
from ticketlens.sources import files, sinks


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_staged_run_equals_composed_plan_and_rerun_adds_nothing(spark, base, work_dir):
    first = ij.run_issue_report(spark, base, work_dir)
    staged = ij.read_final_report(spark, work_dir)
    assert rows(staged) == rows(ij.issue_report_end_to_end(spark, base))
    again = ij.run_issue_report(spark, base, work_dir)
    assert again["issue_rows_added"] == 0 and again["report_rows_added"] == 0
    assert first["report_rows_added"] == staged.count()


def test_half_then_whole_equals_whole(spark, base, work_dir):
    export = spark.read.parquet(f"{base}/ticket_export.parquet")
    cut = export.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    ij.run_issue_report(spark, base, work_dir, export=export.where(F.col("line_id") <= cut))
    ij.run_issue_report(spark, base, work_dir)
    assert rows(ij.read_final_report(spark, work_dir)) == rows(ij.issue_report_end_to_end(spark, base))


def test_resume_partitions_tickets(spark, base):
    done = {r.ticket_id for r in ij.processed_ticket_ids(spark, base).collect()}
    resumed = {r.ticket_id for r in ij.resume_issue_extraction(spark, base).collect()}
    every = {r.ticket_id for r in ij.extract_ticket_issues(spark, base).collect()}
    assert not (resumed & done) and resumed | (every & done) == every
    pending = {r.ticket_id for r in ij.pending_tickets(spark, base).collect()}
    transcripts = {r.ticket_id for r in ij.Workload(spark, base).transcripts.collect()}
    assert pending | (transcripts & done) == transcripts and not (pending & done)


def test_report_rows_per_ticket(spark, base):
    issues = ij.extract_ticket_issues(spark, base)
    counts = issues.groupBy("ticket_id").agg(F.count("*").alias("n"), F.max("position").alias("m"))
    assert counts.where(F.col("n") != F.col("m") + 1).count() == 0
    final = ij.standardize_issue_tags(spark, base)
    assert final.count() == ij.keep_tagged_rows(spark, base).count()
    assert final.where(F.col("tag_status").isNull() | F.col("subcategory").isNull()).count() == 0


def test_export_csv_round_trip(spark, base, work_dir):
    cells = ij.export_report_csv(spark, base)
    odd = spark.createDataFrame(  # made-up cells with quotes, commas, newlines and formula starts
        [tuple(["=x", "", "-1", "", 'say "hi", ok\nnext line', "", "@a", "+b", "", "", "", "", "", "", ""])],
        cells.schema)
    data = cells.unionByName(odd)
    sinks.write_report_csv(data, f"{work_dir}/export", files=1)
    back = spark.read.schema(data.schema).options(**files.REPORT_CSV_READ_OPTIONS).csv(f"{work_dir}/export")
    assert rows(back) == rows(data)
    guarded = rr.guard_cell(F.lit("=SUM(A1)"))
    assert spark.range(1).select(guarded).first()[0] == "'=SUM(A1)"


def test_links_map_back(spark, base):
    links = ij.link_columns(spark, base)
    back = links.select("ticket_id", rr.id_from_link(F.col("ticket_link")).alias("parsed"))
    assert back.where(~F.col("ticket_id").eqNullSafe(F.col("parsed"))).count() == 0


def test_transcript_job_writes_partitions_and_quarantine(spark, base, work_dir):
    from ticketlens.plans import transcripts as tj

    counts = tj.run_ticket_transcripts(spark, base, work_dir)
    written = spark.read.parquet(f"{work_dir}/transcripts")
    expected = tj.build_ticket_transcripts(spark, base)
    assert rows(written.select(*expected.columns)) == rows(expected)
    assert counts["quarantined"] == tj.quarantine_ticket_lines(spark, base).count()
    assert sum(counts["transcripts_saved"].values()) == expected.count()
    again = tj.run_ticket_transcripts(spark, base, work_dir)
    assert again == counts


def test_staged_run_on_dirty_tables(spark, data_dir, work_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty tables")
    ij.run_issue_report(spark, odd, work_dir)
    assert rows(ij.read_final_report(spark, work_dir)) == rows(ij.issue_report_end_to_end(spark, odd))
    quarantined = spark.read.parquet(f"{work_dir}/quarantine")
    assert quarantined.where(F.col("line").isNull() | F.col("reason").isNull()).count() == 0


def test_resume_job_appends_only_new_tickets(spark, base, work_dir):
    first = ij.run_resume_issue_extraction(spark, base, work_dir)
    stored = sinks.read_runs(spark, f"{work_dir}/issues", ij.ISSUE_TABLE_SCHEMA)
    assert rows(stored) == rows(ij.resume_issue_extraction(spark, base))
    assert first["report_rows_quarantined"] == ij.scan_report_csv(spark, base).where("quarantined").count()
    again = ij.run_resume_issue_extraction(spark, base, work_dir)
    assert again["issue_rows_added"] == 0


def test_resumed_tagging_appends_once(spark, base, work_dir):
    assert ij.run_resume_tag_standardization(spark, base, work_dir) == ij.resume_tag_standardization(spark, base).count()
    assert ij.run_resume_tag_standardization(spark, base, work_dir) == 0
    assert rows(ij.read_final_report(spark, work_dir)) == rows(ij.resume_tag_standardization(spark, base))


def test_written_export_reads_back(spark, base, work_dir):
    for _ in range(2):  # the second run replaces the first
        cells = ij.write_report_export(spark, base, f"{work_dir}/csv")
    read = spark.read.schema(cells.schema).options(**files.REPORT_CSV_READ_OPTIONS).csv(f"{work_dir}/csv")
    assert rows(read.na.fill("")) == rows(cells) and cells.count() > 0


def test_run_stores_its_counts(spark, base, work_dir):
    first = ij.run_issue_report(spark, base, work_dir)
    ij.run_issue_report(spark, base, work_dir)
    counts = {(r.stage, r.saved): r for r in sinks.read_runs(spark, f"{work_dir}/stage_counts", ij.STAGE_COUNTS_SCHEMA).collect()}
    n = first["issue_rows_added"]
    assert counts["issues", n].skipped == 0 and counts["issues", 0].skipped == n
    assert counts["report", 0].skipped == first["report_rows_added"]
    assert spark.read.parquet(f"{work_dir}/unknown_tags").columns == ij.unknown_tag_names(spark, base).columns


def test_ledger_accounts_for_everything_loaded(spark, base, work_dir):
    ledger = {r.stage: r for r in ij.run_resumed_report(spark, base, work_dir).collect()}
    assert set(ledger) == {"transcripts", "extraction", "standardization"}
    assert all(r.loaded == r.saved + r.skipped + r.failed for r in ledger.values())
    assert ledger["extraction"].saved == ij.resume_issue_extraction(spark, base).select("ticket_id").distinct().count()
    assert ledger["standardization"].saved == ij.resume_tag_standardization(spark, base).count()
    assert rows(spark.read.parquet(f"{work_dir}/ledger")) == sorted(tuple(r) for r in ledger.values())


def test_spikes_need_history_and_a_jump(spark):
    import datetime as dt
    from ticketlens.operators import insights as ins
    days = [0, 20] + [30] * 4 + [31]                     # made up: one ticket each on most days, four on one
    report = spark.createDataFrame([(i, "A, B" if i == 0 else "A") for i in range(len(days))], "ticket_id long, subcategory string")
    created = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=d)) for i, d in enumerate(days)] + [(99, None)], "ticket_id long, created_at timestamp")
    got = {(r.tag_name, r.day.day + 31 * (r.day.month - 1) - 1): (r.tickets, round(r.baseline * 28), r.spike) for r in ins.issue_spikes(report, created).collect()}
    assert got == {("A", 0): (1, 0, False), ("B", 0): (1, 0, False), ("A", 20): (1, 1, False), ("A", 30): (4, 1, True), ("A", 31): (1, 5, False)}
