import os

from pyspark.sql import functions as F

from ticketlens.operators import insights as ins
from ticketlens.plans import directory as dj


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_is_order_and_batch_independent(spark, data_dir):
    payments = spark.read.parquet(os.path.join(data_dir, "sf0.001", "payments.parquet"))
    whole = ins.payment_latest_status(payments)
    late_first = payments.where(F.col("synced_at") >= "2024-06-01")
    early = payments.where(F.col("synced_at") < "2024-06-01")
    state = ins.merge_payment_versions(None, late_first)
    state = ins.merge_payment_versions(state, early)
    state = ins.merge_payment_versions(state, early)            # a replayed batch changes nothing
    assert rows(ins.current_payments(state)) == rows(whole)


def test_versions_count_distinct_sync_times(spark):
    batch = spark.createDataFrame(
        [(1, 10, "new", None, "2024-01-01 00:00:00", "2024-01-01 00:00:00"),
         (1, 10, "paid", None, "2024-01-01 00:00:00", "2024-01-02 00:00:00"),
         (1, 10, "paid", None, "2024-01-01 00:00:00", "2024-01-02 00:00:00")],
        "order_id bigint, business_id bigint, status string, amount_eur decimal(18,2), created_at string, "
        "synced_at string").select("order_id", "business_id", "status", "amount_eur",
                                   F.col("created_at").cast("timestamp").alias("created_at"),
                                   F.col("synced_at").cast("timestamp").alias("synced_at"))
    (row,) = ins.payment_latest_status(batch).collect()
    assert (row.status, row.versions) == ("paid", 2)


def test_stored_payments_take_batches_in_any_order(spark, data_dir, work_dir):
    payments = spark.read.parquet(os.path.join(data_dir, "sf0.001", "payments.parquet"))
    late = F.col("synced_at") >= "2024-06-01"
    dj.merge_payments(spark, payments.where(late), work_dir)
    dj.merge_payments(spark, payments.where(~late), work_dir)
    assert rows(dj.merge_payments(spark, payments.where(late), work_dir)) == rows(ins.payment_latest_status(payments))
