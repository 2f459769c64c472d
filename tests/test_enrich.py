"""The batch-inference job with an in-process model function standing in for a model."""

import json

from pyspark.sql import functions as F

from ticketlens.operators import enrich as en
from ticketlens.operators import replies as rp

VALID = json.dumps({"summary": "Callback missing", "raw_discovery_tags": ["callback not delivered"],
                    "technical_issues": [{"category": "API & Integrations", "error_code": 500}]})


def make_fake_model():
    """A model stand-in with made-up replies keyed on the ticket number in the prompt:
    fenced, malformed until the third call, failing, or followed by prose."""
    calls = {}

    def model(prompts):
        out = []
        for p in prompts:
            n = int(p.split("#")[1])
            calls[n] = calls.get(n, 0) + 1
            if n == 1:
                out.append("```json\n" + VALID + "\n```\n")
            elif n == 2:
                out.append("not json" if calls[n] < 3 else VALID)
            elif n == 3:
                out.append(RuntimeError("provider unavailable"))
            else:
                out.append(VALID + " trailing prose")
        return out

    return model


def test_model_job_retries_and_records_every_attempt(spark):
    requests = spark.createDataFrame([(i, f"ticket #{i}") for i in range(1, 5)], "ticket_id bigint, prompt string")
    log = en.as_reply_log(en.call_model(requests, make_fake_model(), en.analysis_reply_is_valid, max_attempts=5))
    log = log.cache()
    attempts = {r.ticket_id: r.n for r in log.groupBy("ticket_id").agg(F.max("attempt").alias("n")).collect()}
    assert attempts == {1: 1, 2: 3, 3: 5, 4: 5}
    outcomes = {r.ticket_id: (r.status, r.attempts) for r in rp.attempt_outcomes(rp.parse_analyses(log)).collect()}
    assert outcomes == {1: ("ok", 1), 2: ("ok", 3), 3: ("failed", 5), 4: ("failed", 5)}
    errors = [r.call_error for r in log.where("ticket_id = 3").collect()]
    assert all("provider unavailable" in e for e in errors)


def test_worker_checks_agree_with_spark_rules(spark):
    texts = [VALID, "```json\n" + VALID + "\n```", VALID + " x", '{"summary": "s"}', None, "",
             '{"summary": "s", "technical_issues": null, "raw_discovery_tags": null}',
             '{"summary": 1, "technical_issues": []}']
    df = spark.createDataFrame([(i, 1, 1, None, t, None) for i, t in enumerate(texts)],
                               "reply_id bigint, ticket_id bigint, attempt int, replied_at timestamp, "
                               "reply string, call_error string")
    spark_valid = [r.valid for r in rp.parse_analyses(df).orderBy("reply_id").collect()]
    assert spark_valid == [en.analysis_reply_is_valid(t) for t in texts]
    tag_texts = ['{"tag_names": "A"}', "{}", '{"tag_names": null}', "[]", None]
    tdf = spark.createDataFrame([(i, 1, 1, None, t) for i, t in enumerate(tag_texts)],
                                "reply_id bigint, ticket_id bigint, attempt int, replied_at timestamp, reply string")
    assert [r.valid for r in rp.parse_tag_names(tdf).orderBy("reply_id").collect()] == \
        [en.tagging_reply_is_valid(t) for t in tag_texts]


def test_analysis_job_stores_replies_and_skips_answered_tickets(spark, data_dir, work_dir):
    import os
    from ticketlens.plans import enrichment

    base = os.path.join(data_dir, "sf0.001")
    first = enrichment.run_analysis(spark, base, work_dir)
    assert first["replies_stored"] > 0 and set(first["outcomes"]) <= {"ok", "failed"}
    again = enrichment.run_analysis(spark, base, work_dir)
    assert again["replies_stored"] == 0
    assert again["outcomes"] == first["outcomes"]
