"""Groups of businesses, past resolutions, waiting times and revenue around reports, against plain Python."""

import datetime as dt
import json
import os
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ticketlens.operators import insights as ins
from ticketlens.operators import segments as sg
from ticketlens.operators import taxonomy as tx
from ticketlens.operators import tickets as tk
from ticketlens.plans import directory as dj
from ticketlens.plans import issues as ij
from ticketlens.plans.workload import Workload


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


def groups_by_hand(businesses, pairs):
    group, by_user = {b: {b} for b in businesses}, defaultdict(set)
    for b, u in pairs:
        by_user[u].add(b)
    for linked in by_user.values():
        whole = set().union(*(group[b] for b in linked))
        for b in whole:
            group[b] = whole
    return {b: min(g) for b, g in group.items()}


def test_business_groups(spark, base):
    w = Workload(spark, base)
    want = groups_by_hand([r.business_id for r in w.t.businesses.collect()], [(r.business_id, r.user_id) for r in w.roles.collect()])
    got = dj.business_groups(spark, base).collect()
    assert {r.business_id: r.group_id for r in got} == want and len(got) == len(want)
    revenue = {r.business_id: r for r in w.business_revenue.collect()}
    for r in got:
        members = [b for b, g in want.items() if g == r.group_id]
        amounts = [revenue[b].total_amount_eur for b in members if b in revenue and revenue[b].total_amount_eur is not None]
        assert (r.group_size, r.group_orders, r.group_amount_eur) == (
            len(members), sum(revenue[b].order_count for b in members if b in revenue), sum(amounts) if amounts else None)


def test_long_chains_and_members_of_very_many_businesses(spark):
    chain = [(i + d, i) for i in range(300) for d in (0, 1)]
    pairs = chain + [(i, 9999) for i in range(1000, 4000)] + [(5000, 1), (5000, 1)]
    businesses = spark.range(6000).withColumnRenamed("id", "business_id")
    revenue = spark.createDataFrame([(7, 2, None), (8, 1, Decimal("1.50"))], "business_id long, order_count long, total_amount_eur decimal(28,2)")
    got = {r.business_id: tuple(r)[1:] for r in sg.business_groups(businesses, spark.createDataFrame(pairs, "business_id long, user_id long"), revenue).collect()}
    assert got[300] == got[0] == got[5000] == (0, 302, 3, Decimal("1.50")) and got[3999] == (1000, 3000, 0, None) and got[5999] == (5999, 1, 0, None)


@pytest.fixture(scope="module")
def latest(spark, base):
    """Each ticket's last accepted line, read by Python."""
    w = Workload(spark, base)
    accepted = {r.line_id: r.ticket_id for r in w.tickets.collect()}
    lines = {}
    for r in sorted(w.t.ticket_export.collect(), key=lambda r: r.line_id):
        if r.line_id in accepted:
            lines[accepted[r.line_id]] = json.loads(r.line)
    said = defaultdict(list)
    last = {t: i for i, t in sorted(accepted.items())}
    for r in tk.label_speakers(w.tickets).collect():
        said[r.line_id].append((r.pos, r.speaker, r.message.split(":\n", 1)[1]))
    return {t: (doc, said[last[t]]) for t, doc in lines.items()}


def test_past_resolutions(spark, base, latest):
    answers = {}
    for r in sorted(Workload(spark, base).issue_rows.collect(), key=lambda r: -r.position):
        if r.resolution:
            answers[r.ticket_id] = r.resolution
    words = {t: set(re.findall(r"[^\W_]+", " ".join(m[2] for m in said if m[1] == "Merchant").lower())) for t, (_, said) in latest.items()}
    solved = {t for t, (doc, _) in latest.items() if doc.get("status") == "solved"}
    similar = lambda a, b: len(words[a] & words[b]) / len(words[a] | words[b]) if words[a] | words[b] else 0
    got = {(r.ticket_id, r["rank"]): r for r in ij.suggest_past_resolutions(spark, base).collect()}
    want = {}
    for t in latest.keys() - solved:
        ranked = sorted((similar(t, p) for p in solved & answers.keys()), reverse=True)[:3]
        want |= {(t, i): s for i, s in enumerate(ranked, 1) if s > 0}
    assert set(got) == set(want) and len(want) > 20
    assert all(r.resolution == answers[r.past_ticket_id] and abs(r.similarity - similar(r.ticket_id, r.past_ticket_id)) < 1e-9 for r in got.values())
    assert sum(got[k].similarity >= s - 1e-9 for k, s in want.items()) >= 0.9 * len(want) and all(got[k].similarity >= s - 0.1 for k, s in want.items())
    assert len({(r.ticket_id, r.past_ticket_id) for r in got.values()}) == len(got)


def moment(text):
    try:
        return dt.datetime.fromisoformat(text).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def test_resolution_times(spark, base, latest):
    groups = defaultdict(set)
    for r in ins.report_tags(Workload(spark, base).final_rows).collect():
        groups[r.tag_name, r.business_type].add(r.ticket_id)
    want = {}
    for key, tickets in groups.items():
        waits = ([], [])
        for t in tickets:
            doc, said = latest[t]
            start = moment(doc.get("created_at"))
            times = [(who, moment(doc["comments"][pos].get("created_at"))) for pos, who, _ in said]
            replies, all_ = [x for who, x in times if x and who == "Agent"], [x for _, x in times if x]
            if start and replies:
                waits[0].append((min(replies) - start) // dt.timedelta(seconds=1))
            if start and all_ and doc.get("status") == "solved":
                waits[1].append((max(all_) - start) // dt.timedelta(seconds=1))
        middle = [sorted(w)[(len(w) - 1) // 2] if w else None for w in waits]
        want[key] = (len(tickets), len(waits[0]), len(waits[1]), *middle)
    got = {(r.tag_name, r.business_type): tuple(r)[2:] for r in ij.resolution_times_by_tag(spark, base).collect()}
    assert got == want and want


def test_revenue_impact(spark, base):
    w = Workload(spark, base)
    end = dt.datetime(2024, 12, 31) - dt.timedelta(30)
    created = {r.ticket_id: r.created_at for r in tk.first_export_created(w.t.ticket_export).collect() if r.created_at and r.created_at <= end}
    first = {}
    for r in ins.report_tags(w.final_rows).collect():
        if r.ticket_id in created and r.business_id is not None:
            key = r.tag_name, r.business_id
            first[key] = min(first.get(key, created[r.ticket_id]), created[r.ticket_id])
    orders = defaultdict(list)
    for r in ins.payment_latest_status(w.t.payments).where("status = 'paid'").collect():
        orders[r.business_id].append((r.created_at, r.amount_eur or 0))
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for (tag, business), t in first.items():
        before = sum(a for at, a in orders[business] if t - dt.timedelta(30) <= at < t)
        after = sum(a for at, a in orders[business] if t <= at < t + dt.timedelta(30))
        for i, x in enumerate((1, after < before, before, after)):
            want[tag][i] += x
    assert {r.tag_name: list(r)[1:] for r in ij.issue_revenue_impact(spark, base).collect()} == want and want


def test_payments_are_divided_by_their_number(spark, base, monkeypatch):
    from ticketlens.plans import workload
    want = sorted(ij.issue_revenue_impact(spark, base).collect())
    monkeypatch.setattr(workload, "PAYMENTS_PER_TASK", 100)
    w = Workload(spark, base)
    sizes = w.payments_by_order.groupBy(F.spark_partition_id()).count().collect()
    assert w.payment_parts == 1 + w.t.payments.count() // 100 and max(r["count"] for r in sizes) < 400
    assert sorted(ij.issue_revenue_impact(spark, base).collect()) == want


def test_misspelt_tags_find_their_phrase(spark):
    phrases = spark.createDataFrame([("A", "payout on hold"), ("B", "error 502"), ("C", "error 504"), ("D", "login"), ("E", "payout on bold")], "tag_name string, phrase string")
    asked = ["payout on hold", "payuot on hold", "payout on hld", "eror 502", "error 503", "logn", "payout in held", "", "payout on gold"]
    got = {(r.phrase, r.tag_name) for r in tx.similar_phrases(spark.createDataFrame([(x,) for x in asked], "phrase string"), phrases).collect()}
    assert got == {("payout on hold", "A"), ("payuot on hold", "A"), ("payout on hld", "A"), ("eror 502", "B"), ("payout on gold", "A"), ("payout on gold", "E")}


def test_fault_phrases_are_mined(spark):
    # Made-up tickets: a fault that no tag names, between greetings and ids.
    from ticketlens.operators.phrases import fault_phrases
    texts = [(i, f"Hello dear team. Today the voucher scanner freezes, order {90000 + i}.") for i in range(12)]
    texts += [(100 + i, f"Hello dear team. The {x} is late on 12 May.") for i, x in enumerate("payout refund invoice report page letter voucher scanner".split() * 12)]
    texts += [(300 + i, "Hello dear team. Thank you.") for i in range(300)]
    tags = spark.createDataFrame([("scanner offline",), ("voucher rejected",), ("scanner freezes",)], "tag string")
    got = fault_phrases(spark.createDataFrame(texts, "ticket_id long, text string"), tags).groupBy("phrase").agg(F.count("*").alias("n")).collect()
    found = {r.phrase: r.n for r in got}
    assert found["voucher scanner freezes"] == 12 and not [p for p in found if re.search("hello|team|may|[0-9]", p)]
