"""Named orders, merchant histories, taxonomy reviews and silence risks against brute force. All rows are made up."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from helpers import MemoryTables, eur, ts
from ticketlens.operators import activity, named_orders, taxonomy
from ticketlens.plans import issues
from ticketlens.plans.workload import Workload

COMMENTS = "line_id long, ticket_id long, requester_id long, comments array<struct<author_id:long,body:string>>"


def test_named_orders_are_linked_to_their_current_state(spark):
    texts = ["Order 0012 and order #13, ORDER # 14.", "reorder 15, order no 16, order ## 17, order 99999999999999999999", "<b>order</b> 12 again, order: 18", None]
    tickets = spark.createDataFrame([(1, 1, 5, [(5, t) for t in texts] + [(6, "order 19")]), (2, 2, 5, [(5, "order 12")]), (3, 3, 5, [])], COMMENTS)
    routes = spark.createDataFrame([(1, 70)], "ticket_id long, business_id long")
    pay = lambda order, business, status, day: (order, business, status, eur("5.00"), ts("2024-01-01"), ts(day))
    t = MemoryTables(spark)
    payments = spark.createDataFrame([pay(12, 70, "new", "2024-01-02"), pay(12, 70, "paid", "2024-01-03"), pay(13, 71, "paid", "2024-01-02"), pay(19, 70, "paid", "2024-01-02")],
                                     "order_id long, business_id long, status string, amount_eur decimal(18,2), created_at timestamp, synced_at timestamp")
    assert set(payments.columns) <= set(t.payments.columns)
    got = {(r.ticket_id, r.order_id): (r.relation, r.status) for r in named_orders.link_tickets_to_orders(tickets, routes, payments).collect()}
    assert got == {(1, 12): ("own", "paid"), (1, 13): ("other", "paid"), (1, 14): ("unknown", None), (2, 12): ("other", "paid")}


def test_one_merchant_is_read_without_the_others(spark, data_dir, work_dir):
    stored = issues.run_merchant_dashboard(spark, os.path.join(data_dir, "sf0.001"), f"{work_dir}/dashboard")
    by_file = stored.groupBy(F.input_file_name()).agg(F.min("business_id").alias("low"), F.max("business_id").alias("high")).orderBy("low").collect()
    assert stored.count() and all(a.high < b.low for a, b in zip(by_file, by_file[1:]))


def test_phrase_review_equals_brute_force(spark, data_dir):
    w = Workload(spark, os.path.join(data_dir, "sf0.001"))
    tags = {r.ticket_id: {t.strip().lower() for t in r.tags if t and t.strip()} for r in w.chosen.collect()}
    tickets = [(tags[r.ticket_id], set(filter(None, r.subcategory.split(", ")))) for r in w.subcategories.where("status = 'ok'").collect() if r.ticket_id in tags]
    listed = {(p.strip().lower(), r.tag_name) for r in w.t.taxonomy.collect() for p in r.raw_tags if p and p.strip()}
    want = {}
    for phrase, name in listed | {(p, n) for ps, ns in tickets for p in ps for n in ns}:
        both, has, tag = (sum(f(ps, ns) for ps, ns in tickets) for f in (lambda ps, ns: phrase in ps and name in ns, lambda ps, ns: phrase in ps, lambda ps, ns: name in ns))
        want[phrase, name] = ((phrase, name) in listed, both, has, tag, round(both * len(tickets) / (has * tag), 9) if has * tag else None)
    got = taxonomy.review_phrases(w.chosen, w.subcategories, w.t.taxonomy).collect()
    assert {(r.phrase, r.tag_name): (*r[2:6], None if r.lift is None else round(r.lift, 9)) for r in got} == want and len(got) == len(want)


PAYMENTS = "business_id long, status string, created_at timestamp, synced_at timestamp"


def risks(spark, rows, as_of, businesses):
    known = spark.createDataFrame([(b,) for b in businesses], "business_id long")
    return {r.business_id: r.risk for r in activity.silence_risks(spark.createDataFrame(rows, PAYMENTS), known, as_of).collect()}


def test_silence_risk_finds_leavers_and_ignores_what_came_later(spark):
    """Half of the businesses stop for good at some day; the others go on."""
    draw, start, as_of, horizon = random.Random(5), ts("2023-01-01"), ts("2024-09-01"), dt.timedelta(days=60)
    rows = []
    for b in range(300):
        every, last = draw.uniform(3, 20), draw.uniform(60, 660) if b % 2 else 700
        at = draw.uniform(0, every)
        while at < last:
            rows.append((b, "paid", start + dt.timedelta(days=at), start + dt.timedelta(days=at + 0.1)))
            at += draw.expovariate(1 / every)
    before = [r for r in rows if r[3] < as_of]
    got = risks(spark, rows, as_of, range(299))
    after = {b for b, _, created, _ in rows if as_of <= created < as_of + horizon}
    assert set(got) == {b for b, _, created, _ in before if created >= ts("2023-09-01")} - {299}
    silent, active = [r for b, r in got.items() if b not in after], [r for b, r in got.items() if b in after]
    assert sum((s > a) + (s == a) / 2 for s in silent for a in active) >= 0.8 * len(silent) * len(active)
    again = risks(spark, before + [(0, "paid", ts("2024-08-01"), ts("2024-10-01"))], as_of, range(299))
    assert set(again) == set(got) and all(abs(again[b] - r) < 0.01 for b, r in got.items())


def test_silence_risk_without_leavers_or_history(spark):
    daily = [(1, "paid", ts("2024-01-01") + dt.timedelta(days=d), ts("2024-01-02") + dt.timedelta(days=d)) for d in range(300)]
    assert 0 <= risks(spark, daily, ts("2024-09-01"), [1])[1] < 0.5
    assert risks(spark, daily, ts("2024-01-10"), [1, 2]) == {1: 0.5}
    assert risks(spark, [], ts("2024-01-10"), [1]) == {}
