"""Queries without reference SQL, against exact or brute-force versions of themselves."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from ticketlens.operators import categories as ct
from ticketlens.operators import enrich as en
from ticketlens.operators import insights as ins
from ticketlens.operators import rules as ru
from ticketlens.operators import replies as rp
from ticketlens.operators import segments as sg
from ticketlens.plans import directory as dj
from ticketlens.plans import enrichment as ej
from ticketlens.plans import issues as ij
from ticketlens.plans.workload import Workload


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_estimates_within_five_percent(spark, base):
    exact = ins.report_tags(ij.issue_report_end_to_end(spark, base)).groupBy("tag_name").agg(
        F.count_distinct("ticket_id").alias("t"), F.count_distinct("business_id").alias("b"))
    approx = ij.approx_distinct_tickets_per_tag(spark, base)
    pairs = approx.join(exact, "tag_name", "full_outer").collect()
    assert pairs and all(abs(r.tickets - r.t) <= 0.05 * r.t and abs(r.businesses - r.b) <= 0.05 * r.b for r in pairs)


def test_quantiles_within_rank_error(spark, base):
    w = Workload(spark, base)
    rows = sg.paid_orders_in_window(w.t.payments, w.t.businesses).where(F.col("amount_eur").isNotNull()).join(
        w.segments, "business_id").select("business_type", "amount_eur").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.business_type, []).append(r.amount_eur)
    result = {r.business_type: r for r in dj.approx_order_amount_quantiles(spark, base).collect()}
    assert set(result) == set(groups)
    for kind, values in groups.items():
        values.sort()
        n = len(values)
        for q, got in ((0.5, result[kind].p50), (0.9, result[kind].p90), (0.99, result[kind].p99)):
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_heavy_hitters_exact_shares(spark, base):
    w = Workload(spark, base)
    paid = sg.paid_orders_in_window(w.t.payments, w.t.businesses)
    total = paid.count()
    counts = {r.business_id: r["count"] for r in paid.groupBy("business_id").count().collect()}
    got = {r.business_id: r.est_orders for r in dj.approx_paid_heavy_hitters(spark, base).collect()}
    assert {b for b, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[b] >= 0.009 * total and abs(counts[b] - c) <= 0.001 * total for b, c in got.items())


def test_rule_replies_are_valid_and_grounded(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    w = Workload(spark, base)
    replies = ej.rule_based_ticket_analysis(spark, base)
    phrases = {" ".join(p.lower().replace(",", " ").split()) for r in w.t.taxonomy.collect() for p in r.raw_tags}
    texts = {r.ticket_id: r.cleaned_conversation.lower() for r in w.ticket_transcripts.collect()}
    rows = replies.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert en.analysis_reply_is_valid(r.reply)
        reply = json.loads(r.reply)
        for tag in reply["raw_discovery_tags"]:
            assert tag in phrases or tag.split()[-1].isdigit()
            assert tag.split()[0] in texts[r.ticket_id]
    log = replies.select(F.col("ticket_id").alias("reply_id"), "ticket_id", F.lit(1).alias("attempt"),
                         F.lit(None).cast("string").alias("call_error"), "reply")
    assert rp.parse_analyses(log).where(~F.col("valid")).count() == 0


def test_analysis_prompts_wrap_pending_transcripts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    w = Workload(spark, base)
    pending = {r.ticket_id: r.cleaned_conversation for r in ej.pending_transcripts(w).collect()}
    prompts = {r.ticket_id: r.prompt for r in ej.analysis_prompts(spark, base).collect()}
    assert prompts == {t: en.ANALYSIS_PROMPT_HEAD + text + en.ANALYSIS_PROMPT_TAIL for t, text in pending.items()}


TAGS = [("Payout Hold", "", ["payout on hold", "withdrawal delayed"]), ("Two-Factor Access", "", ["login loop", "2fa code not received"])]


@pytest.fixture(scope="module")
def taxonomy(spark):
    return spark.createDataFrame(TAGS, "tag_name string, definition string, raw_tags array<string>")


def found_issues(spark, taxonomy, talks):
    transcripts = spark.createDataFrame(talks, "ticket_id long, cleaned_conversation string")
    learnt = spark.createDataFrame([("Payments & Funds", "payout held"), ("KYC & Verification", "login code")], "category string, t string")
    issues = ru.candidate_issues(transcripts, taxonomy, ct.train_categories(learnt, F.col("t")))
    return issues, ru.agent_statements(issues, transcripts, taxonomy)


def test_a_fix_closes_only_the_issue_it_speaks_of(spark, taxonomy):
    # Made-up conversations.
    both = "Merchant:\nOur payout on hold worries us. There is also a login loop.\n\nAgent:\n"
    talks = [(1, both + "The payout was released."), (2, both + "The login problem has been fixed. Please check the withdrawal page."),
             (3, both + "We are checking."), (4, "Merchant:\nA login loop.\n\nAgent:\nWe deployed a fix."), (5, both + "The payout is not fixed yet.")]
    issues, statements = found_issues(spark, taxonomy, talks)
    open_ = ru.with_resolution(ru.unresolved_issues(issues, statements), statements).collect()
    payout, login = "Payout Hold", "Two-Factor Access"
    assert {(r.ticket_id, r.tag_name, r.resolution) for r in open_} == {
        (1, login, ""), (2, payout, "Please check the withdrawal page."), (3, payout, ""), (3, login, ""), (5, payout, ""), (5, login, "")}


def test_issue_fields_come_from_what_agents_state(spark, taxonomy):
    # Made-up conversations.
    talks = [(1, "Merchant:\nA login loop.\n\nAgent:\nDue to a bad key it stopped. You can add a new key.\n\nAgent:\nWe are checking."),
             (2, "Merchant:\nPayout on hold.\n\nAgent:\nWe are checking.")]
    issues, statements = found_issues(spark, taxonomy, talks)
    got = {r.ticket_id: r for r in ru.with_resolution(issues, statements).collect()}
    assert got[1].resolution == "You can add a new key." and got[1].root_cause_hypothesis == "Due to a bad key it stopped"
    assert (got[2].resolution, got[2].root_cause_hypothesis) == ("", "")
    assert (got[1].category, got[2].category) == ("KYC & Verification", "Payments & Funds")


def test_categories_are_learnt_from_placed_issues(spark):
    # Made-up issues, whose words tell their category but for one in ten.
    names = {"Payments & Funds": "payout refund invoice", "API & Integrations": "callback webhook signature", "Other": "question feature"}
    draw = random.Random(4)
    rows = []
    for i in range(600):
        category = draw.choice(list(names))
        words = names[category if draw.random() < .9 else draw.choice(list(names))].split()
        rows.append((i, 0, category, " ".join([draw.choice(words), draw.choice(["fails", "late", "wrong"])]), "", "", None, "again"))
    issues = spark.createDataFrame([*rows, (700, 0, "", "", "", "", "", ""), (701, 0, "No Such", "payout", "", "", "", "")],
                                   "ticket_id long, position int, category string, subcategory string, user_intent_failed string, system_message string, affected_component string, description string")
    got = ct.category_accuracy(issues).collect()
    assert sum(r.right for r in got) > 0.85 * sum(r.issues for r in got) > 2 * sum(r.right_by_frequency for r in got)
    untaught = ct.train_categories(issues.limit(0), ct.issue_text())
    asked = issues.limit(3).drop("category")
    assert {r.category for r in ct.classify(asked, ["ticket_id"], ct.issue_text(), untaught).collect()} == {"Other"}


def test_a_tag_with_a_comma_is_matched_whole(spark, base):
    rows = [r for r in ej.standardize_tags(spark, base).collect() if "document blurry, resubmit" in r.raw_discovery_tags]
    assert rows and all("Identity Document Rejected" in r.subcategory for r in rows)
