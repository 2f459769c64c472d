"""Inputs that must come through whole: blank lines, repeated keys, late rows, raising prompts. All made up."""

import datetime as dt

from pyspark.sql import functions as F
from ticketlens.functions.jsontext import with_strict_object
from ticketlens.functions.text import clean_message
from ticketlens.operators.enrich import call_model
from ticketlens.operators.rules import _reports_fix
from ticketlens.sources.tables import TABLE_SCHEMAS
from ticketlens.streaming import jobs


def test_many_blank_lines(spark):
    df = spark.createDataFrame([("a" + "\n" * 200_000 + "b \n \n c",)], "t string")
    assert df.select(clean_message(F.col("t"))).first()[0] == "a\nb \n c"


def test_repeated_json_key_keeps_last_value(spark):
    df = with_strict_object(spark.createDataFrame([('{"id": 1, "id": 2}',)], "t string"), "t", "v")
    assert df.select(F.variant_get("v", "$.id", "int")).first()[0] == 2


def test_fix_reports_are_whole_and_not_negated(spark):
    said = {"This is resolved now.": True, "It is still unresolved.": False, "It is not resolved. We are checking.": False, "The bug has been fixed.": True}
    df = spark.createDataFrame([(x,) for x in said], "t string")
    assert {r.t: r.fixed for r in df.select("t", _reports_fix(F.col("t")).alias("fixed")).collect()} == said


def test_raising_prompt_fails_alone(spark):
    def model(prompts):
        if "bad" in prompts:
            raise ValueError("refused")
        return ["{}"] * len(prompts)

    requests = spark.createDataFrame([(i, "bad" if i == 3 else "good") for i in range(8)], "ticket_id long, prompt string").coalesce(1)
    log = call_model(requests, model, lambda text: True, max_attempts=2).collect()
    assert sorted(r.ticket_id for r in log if r.reply is None) == [3, 3]
    assert len([r for r in log if r.reply]) == 7


def test_late_and_future_payments_count(spark, work_dir):
    day = lambda text: dt.datetime.fromisoformat(text)
    rows = [(1, 5, "paid", None, day("2042-01-01"), day("2024-01-01")), (2, 5, "paid", None, day("2024-01-04"), day("2024-01-05")), (3, 5, "paid", None, day("2023-01-04"), day("2024-01-06"))]
    for row in rows:
        spark.createDataFrame([row], TABLE_SCHEMAS["payments"]).coalesce(1).write.mode("append").parquet(f"{work_dir}/payments.parquet")
    jobs.run_paid_totals_stream(spark, work_dir, f"{work_dir}/out", max_files=1)
    assert jobs.read_stream_paid_totals(spark, f"{work_dir}/out").count() == 3
