"""Streaming jobs equal their batch counterparts whatever the batch split and restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ticketlens.plans.workload import Workload
from ticketlens.streaming import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def split_table(df, folder, parts, order_col):
    """Writes `df` as `parts` files, each a contiguous range of `order_col`."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_ticket_stream_equals_batch_across_restarts(spark, base, work_dir):
    export = spark.read.parquet(f"{base}/ticket_export.parquet")
    split_table(export, f"{work_dir}/staging", 4, "line_id")
    source, out = f"{work_dir}/export", f"{work_dir}/out"
    for i in (1, 2):   # first two files arrive, the job stops, then the rest arrive
        spark.read.parquet(f"{work_dir}/staging/part{i:03d}").write.mode("append").parquet(source)
    jobs.run_ticket_export_stream(spark, base, out, export_path=source, max_files=1)
    for i in (3, 4):
        spark.read.parquet(f"{work_dir}/staging/part{i:03d}").write.mode("append").parquet(source)
    jobs.run_ticket_export_stream(spark, base, out, export_path=source, max_files=1)
    assert rows(jobs.read_stream_transcripts(spark, out)) == rows(Workload(spark, base).transcripts)


def test_reply_stream_handles_late_lower_attempts(spark, base, work_dir):
    replies = spark.read.parquet(f"{base}/analysis_replies.parquet")
    # Highest attempts first, so earlier attempts arrive late and must replace the choice.
    split_table(replies, f"{work_dir}/replies", 3, F.col("attempt").desc())
    jobs.run_analysis_reply_stream(spark, base, f"{work_dir}/out", replies_path=f"{work_dir}/replies/*", max_files=1)
    expected = Workload(spark, base).issue_rows
    assert rows(jobs.read_stream_issue_rows(spark, f"{work_dir}/out")) == rows(expected)


def test_paid_totals_stream_counts_late_rows(spark, base, work_dir):
    payments = spark.read.parquet(f"{base}/payments.parquet")
    split_table(payments, f"{work_dir}/payments", 5, "synced_at")
    jobs.run_paid_totals_stream(spark, base, f"{work_dir}/out", payments_path=f"{work_dir}/payments/*", max_files=1)
    assert rows(jobs.read_stream_paid_totals(spark, f"{work_dir}/out")) == rows(jobs.paid_totals(payments))


@pytest.mark.parametrize("stream, table, run, order", [
    ("issues", "analysis_replies", jobs.run_analysis_reply_stream, "attempt"),
    ("paid_totals", "payments", jobs.run_paid_totals_stream, "synced_at"),
])
def test_compacting_at_any_time_changes_no_result(spark, base, work_dir, stream, table, run, order):
    split_table(spark.read.parquet(f"{base}/{table}.parquet"), f"{work_dir}/staging", 3, F.desc(order))
    source, out = f"{work_dir}/source", f"{work_dir}/out"
    folder, schema, _ = jobs.OUTPUTS[stream]
    for i in (1, 2, 3):
        spark.read.parquet(f"{work_dir}/staging/part{i:03d}").write.mode("append").parquet(source)
        run(spark, base, out, source)
        if i < 3:
            for _ in range(i):  # once after the first batch, twice after the second
                jobs.compact_output(spark, out, stream)
    # A compaction and a batch that were stopped before their end leave files that nobody may read.
    partial = spark.read.parquet(f"{out}/{folder}/batch_id=0")
    partial.write.parquet(f"{out}/current/{stream}/rows/stopped")
    partial.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/{folder}/batch_id=99")
    w = Workload(spark, base)
    expected = rows((w.issue_rows if stream == "issues" else jobs.paid_totals(w.t.payments)).select(*spark.createDataFrame([], schema).columns))
    assert rows(jobs.read_current_output(spark, out, stream)) == expected
    assert rows(jobs.compact_output(spark, out, stream)) == expected


def test_compacted_outputs_hold_every_stream(spark, base):
    got = {r.stream: r.n for r in jobs.compact_stream_outputs(spark, base).groupBy("stream").agg(F.count("*").alias("n")).collect()}
    w = Workload(spark, base)
    assert got == {"transcripts": w.transcripts.count(), "issues": w.issue_rows.count(), "paid_totals": jobs.paid_totals(w.t.payments).count()}
