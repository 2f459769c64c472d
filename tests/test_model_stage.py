"""The model-stage jobs: tagging requests, the pluggable tagging backend and the rule outputs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from ticketlens.operators.categories import CATEGORIES
from ticketlens.plans import enrichment as ej
from ticketlens.plans import issues as ij
from ticketlens.plans.workload import Workload


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_tagging_prompts_one_per_distinct_input(spark, base):
    w = Workload(spark, base)
    tagged = w.tagged.select("ticket_id", "summary", "raw_discovery_tags").collect()
    expected = {}
    for r in tagged:
        expected.setdefault((r.summary, r.raw_discovery_tags), set()).add(r.ticket_id)
    prompts = ij.tagging_prompts(spark, base).collect()
    assert {(p.summary, p.raw_discovery_tags): p.tickets for p in prompts} == \
        {k: len(v) for k, v in expected.items()}
    taxonomy = w.t.taxonomy.collect()
    for p in prompts[:20]:
        assert p.summary in p.prompt and p.raw_discovery_tags in p.prompt
        for t in taxonomy:
            assert json.dumps(t.tag_name) in p.prompt and json.dumps(t.definition) in p.prompt
            assert all(json.dumps(ph) in p.prompt for ph in t.raw_tags)


def make_tagger():
    """A stand-in model: names two tags, one of them not in the taxonomy (made up)."""
    def model(prompts):
        return ['{"tag_names": "Payout Hold, Made Up Tag"}' for _ in prompts]
    return model


def test_standardize_tags_with_a_model_function(spark, base):
    result = ej.standardize_tags(spark, base, model_fn=make_tagger()).collect()
    assert result and all(r.status == "ok" and r.subcategory == "Payout Hold" for r in result)
    offline = ej.standardize_tags(spark, base).collect()
    assert len(offline) == len(result)


def test_rule_outputs_are_consistent(spark, base):
    categories = ej.classify_issues(spark, base)
    assert {r.category for r in categories.collect()} <= set(CATEGORIES)
    unresolved = ej.keep_unresolved_issues(spark, base)
    assert unresolved.join(categories, ["ticket_id", "tag_name"], "left_anti").count() == 0
    fields = ej.extract_issue_fields(spark, base)
    assert fields.count() == unresolved.count()
    assert fields.where(F.col("description").isNull() | F.col("error_code").isNull()).count() == 0
    summaries = ej.summarize_tickets(spark, base)
    assert summaries.count() == Workload(spark, base).ticket_transcripts.count()
    outcomes = ej.analyze_tickets(spark, base)
    assert outcomes.where(F.col("status") != "ok").count() == 0


def test_rule_tag_agreement_counts_match_brute_force(spark, base):
    from ticketlens.operators import replies as rp
    from ticketlens.operators import rules as ru
    from ticketlens.operators import taxonomy as tx

    w = Workload(spark, base)
    transcripts = w.ticket_transcripts.select("ticket_id", "cleaned_conversation")
    rule_log = ru.rule_replies(transcripts, w.t.taxonomy, w.categories).select(
        F.col("ticket_id").alias("reply_id"), "ticket_id", F.lit(1).alias("attempt"),
        F.lit(None).cast("string").alias("call_error"), "reply")
    rule = {r.ticket_id: set(filter(None, r.subcategory.split(", "))) for r in
            tx.standardize_tags_by_phrases(rp.parse_analyses(rule_log), w.t.taxonomy).collect()}
    model = {r.ticket_id: set(filter(None, r.subcategory.split(", "))) for r in
             tx.standardize_tags_by_phrases(w.chosen, w.t.taxonomy).collect()}
    shared = {r.ticket_id for r in w.chosen.select("ticket_id").collect()} & \
        {r.ticket_id for r in transcripts.select("ticket_id").collect()}
    expected = {}
    for t in shared:
        a, b = rule.get(t, set()), model.get(t, set())
        for tag in a | b:
            e = expected.setdefault(tag, [0, 0, 0])
            e[0 if tag in a and tag in b else 1 if tag in a else 2] += 1
    got = {r.tag_name: [r.agree, r.rule_only, r.model_only] for r in ej.rule_tag_agreement(spark, base).collect()}
    assert got == expected


def test_summaries_and_tags_come_from_a_given_model(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")

    def model(prompts):  # made-up replies
        return ['{"summary": "In English.", "raw_discovery_tags": ["error 502"], "technical_issues": []}' for _ in prompts]

    tickets = ej.summarize_tickets(spark, base).count()
    summaries = ej.summarize_tickets(spark, base, model_fn=model).collect()
    assert len(summaries) == tickets and {r.summary for r in summaries} == {"In English."}
    assert {tuple(r.tags) for r in ej.extract_diagnostic_tags(spark, base, model_fn=model).collect()} == {("error 502",)}
