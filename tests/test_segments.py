import datetime as dt

from pyspark.sql import functions as F

from ticketlens.operators import directory as dr
from ticketlens.operators import segments as sg
from ticketlens.plans.workload import Workload

from helpers import MemoryTables, eur, ts

AS_OF = dt.date(2024, 12, 31)


def business(i, email, status, success=None, first=None, deleted=None):
    return (i, email, status, success, first, deleted)


def payment(order, biz, status, amount, created):
    return (order, biz, status, eur(amount) if amount is not None else None, ts(created), ts(created))


def small_world(spark, vip_count=2):
    businesses = [
        business(1, "a@shop.test", "success", ts("2024-01-01 00:00:00")),
        business(2, "b@shop.test", "expired", None, ts("2023-01-01 00:00:00")),
        business(3, "c@other.test", "pending"),
        business(4, "d@x.test", None),                       # NULL status: no segment unless VIP
        business(5, "e@x.test", "Success"),                  # case matters: not verified
        business(6, "f@x.test", "success", deleted=ts("2024-05-01 00:00:00")),
        business(7, "g@x.test", "success"),
    ]
    payments = [
        payment(10, 1, "paid", "100.00", "2023-12-31 00:00:00"),   # exactly at the window start
        payment(11, 1, "paid", "50.00", "2025-02-01 00:00:00"),    # after as_of still counts
        payment(12, 2, "paid", "150.00", "2024-06-01 00:00:00"),
        payment(13, 3, "paid", "150.00", "2024-06-01 00:00:00"),   # ties with 2 at rank 2/3
        payment(14, 4, "PAID", "999.00", "2024-06-01 00:00:00"),   # upper case is not paid
        payment(15, 7, "paid", "10.00", "2023-12-30 23:59:59"),    # just before the window
        payment(16, 99, "paid", "5000.00", "2024-06-01 00:00:00"), # unknown business
        payment(17, None, "paid", "1.00", "2024-06-01 00:00:00"),
        payment(18, 5, "paid", None, "2024-06-01 00:00:00"),
    ]
    tables = MemoryTables(spark, businesses=businesses, payments=payments)
    return Workload(spark, "unused", AS_OF, vip_count=vip_count, tables=tables)


def test_window_bounds_and_status(spark):
    w = small_world(spark)
    ids = {r.order_id for r in sg.paid_orders_in_window(w.t.payments, w.t.businesses, AS_OF).collect()}
    assert ids == {10, 11, 12, 13, 18}


def test_revenue_sums_and_null_amounts(spark):
    w = small_world(spark)
    rows = {r.business_id: (r.order_count, r.total_amount_eur) for r in w.business_revenue.collect()}
    assert rows == {1: (2, eur("150.00")), 2: (1, eur("150.00")), 3: (1, eur("150.00")), 5: (1, None)}


def test_vip_ties_break_on_lower_id_and_nulls_last(spark):
    w = small_world(spark, vip_count=3)
    assert [(r.business_id, r.rank) for r in w.vips.orderBy("rank").collect()] == [(1, 1), (2, 2), (3, 3)]
    w4 = small_world(spark, vip_count=4)
    assert [r.business_id for r in w4.vips.orderBy("rank").collect()] == [1, 2, 3, 5]


def test_segments_are_disjoint_and_follow_status_rules(spark):
    w = small_world(spark, vip_count=2)
    seg = {r.business_id: (r.business_type, r.order_count) for r in w.segments.collect()}
    assert seg == {1: ("vip", 2), 2: ("vip", 1), 3: ("unverified", 1), 5: ("unverified", 1), 7: ("verified", 0)}


def test_segment_sizes_total_row(spark):
    w = small_world(spark)
    sizes = {r.business_type: (r.businesses, r.paid_orders) for r in sg.segment_sizes(w.segments).collect()}
    assert sizes == {"vip": (2, 3), "unverified": (2, 2), "verified": (1, 0), None: (5, 5)}


def test_dormant_and_exclude_vips(spark):
    w = small_world(spark)
    assert sg.dormant_verified_count(w.t.businesses, w.revenue).first()[0] == 1
    rows = {r.business_type: (r.before, r.after) for r in sg.exclude_vips(w.t.businesses, w.vips).collect()}
    assert rows == {"verified": (2, 1), "previously_verified": (1, 0), "unverified": (2, 2)}


def test_merge_vip_emails_keeps_order_and_duplicates(spark):
    vips = spark.createDataFrame([(1, "boss@corp.test")], "business_id bigint, email string")
    roles = spark.createDataFrame([(1, ["b@corp.test"])], "business_id bigint, role_emails array<string>")
    users = spark.createDataFrame(
        [(1, "a@corp.test", None), (2, "a@corp.test", None), (3, "b@corp.test", None),
         (4, "z@corp.test", ts("2024-01-01 00:00:00")), (5, "y@CORP.test", None)],
        "user_id bigint, email string, deleted_at timestamp")
    domain_users = dr.vip_domain_users(vips, dr.valid_user_emails(users))
    merged = dr.merge_vip_emails(vips, roles, domain_users).first().role_emails
    assert merged == ["b@corp.test", "a@corp.test", "a@corp.test"]


def test_role_lists_sort_nulls_first(spark):
    roles = spark.createDataFrame(
        [(1, 1, "owner", "b@x"), (1, 2, None, "z@x"), (1, 3, "admin", None), (1, 4, "admin", "a@x"),
         (1, 5, "owner", "b@x")],
        "business_id bigint, user_id bigint, roles string, user_email string")
    segments = spark.createDataFrame([(1, "verified", 0)], "business_id bigint, business_type string, order_count bigint")
    got = dr.role_emails_by_business(roles, segments).first().role_emails
    assert got == ["z@x", None, "a@x", "b@x", "b@x"]


def test_directory_shapes(spark):
    w = small_world(spark)
    rows = {r.business_id: r for r in w.directory.collect()}
    assert rows[1].total_amount_eur == 150.0 and rows[7].total_amount_eur is None
    assert rows[7].verification_date is None or rows[7].business_type == "verified"
    assert all(r.role_emails == [] for r in rows.values())
    stats = {r.business_type: (r.businesses, r.total_emails, r.mean_emails)
             for r in dr.contact_email_stats(w.directory).collect()}
    assert stats["previously_verified"] == (0, 0, 0.0)


def test_directory_json_round_trip(spark):
    w = small_world(spark)
    lines = dr.directory_json_lines(w.directory)
    schema = "type string, main_email string, role_emails array<string>, order_count bigint, " \
             "total_amount_eur double, verification_date string"
    back = lines.select("business_id", F.from_json("json", schema).alias("j")).select("business_id", "j.*")
    expected = dr.verification_dates(w.directory).join(w.directory, "business_id").select(
        "business_id", F.col("business_type").alias("type"), "main_email", "role_emails", "order_count",
        "total_amount_eur", F.col("verification_text").alias("verification_date"))
    assert sorted(back.collect()) == sorted(expected.collect())
    assert all('"total_amount_eur":null' in r.json or '"total_amount_eur":1' in r.json for r in lines.collect())


def test_directory_job_writes_and_matches_plan(spark, data_dir, work_dir):
    import os
    from ticketlens.plans import directory as dj
    base = os.path.join(data_dir, "sf0.001")
    report = dj.run_business_directory(spark, base, work_dir)
    written = spark.read.parquet(f"{work_dir}/directory")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, dj.build_business_directory(spark, base).collect()))
    lines = spark.read.text(f"{work_dir}/directory_json").count()
    count = written.count()
    assert lines == count == report["segment_sizes"][None][0]
    dj.run_business_directory(spark, base, work_dir)          # a rerun replaces, never appends
    assert spark.read.parquet(f"{work_dir}/directory").count() == count


def test_directory_refresh_applies_only_the_differences(spark, data_dir, work_dir):
    import os
    from ticketlens.plans import directory as dj
    from ticketlens.sources import sinks
    base = os.path.join(data_dir, "sf0.001")

    def stored():
        return sorted(map(str, sinks.read_current(spark, work_dir, dr.DIRECTORY_SCHEMA).collect()))

    added = dj.run_directory_refresh(spark, base, work_dir, "2024-06-30")
    assert {r.change for r in added.collect()} == {"added"}
    before = stored()
    changes = dj.run_directory_refresh(spark, base, work_dir, "2024-12-31")
    assert 0 < changes.count() and stored() != before
    assert stored() == sorted(map(str, dj.build_business_directory(spark, base, "2024-12-31").collect()))
    assert dj.run_directory_refresh(spark, base, work_dir, "2024-12-31").count() == 0


def test_directory_changes_compare_every_column(spark):
    row = lambda i, emails, total=None: (i, "vip", None, emails, 1, total, None)
    old = spark.createDataFrame([row(1, ["a"]), row(2, ["a", "b"]), row(3, []), row(4, ["x"])], dr.DIRECTORY_SCHEMA)
    new = spark.createDataFrame([row(1, ["a"]), row(2, ["b", "a"]), row(4, ["x"], 2.0), row(5, [])], dr.DIRECTORY_SCHEMA)
    changes = dr.directory_changes(old, new)
    assert {r.business_id: r.change for r in changes.collect()} == {2: "changed", 3: "removed", 4: "changed", 5: "added"}
    assert sorted(map(str, dr.apply_directory_changes(old, changes).collect())) == sorted(map(str, new.collect()))
