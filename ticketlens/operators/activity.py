"""Which businesses are about to stop receiving paid orders, learnt from those that stopped before.

Every business is looked at on several past days, each time through what was known that day only, next to
whether paid orders followed. A logistic regression over these looks gives today's risk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_timestamp_literal
from ..session import cut_lineage

DAY = 86_400.0
RECENT = (14, 30, 60, 120)  # days whose orders are counted
FEATURES = ("quiet", "pace", "overdue", "tenure", *(f"last_{d}" for d in RECENT))


def activity(payments: DataFrame, days: list[dt.datetime], horizon: int) -> DataFrame:
    """(business_id, at, FEATURES, silent): each business on each of `days`, if it had paid orders in the year before.

    Features use rows created and synced before `at` only. `silent` tells whether no paid order was created
    in the `horizon` days from `at` on.
    """
    at = F.explode(F.array(*map(utc_timestamp_literal, days))).alias("at")
    rows = payments.where("status = 'paid' and business_id is not null").select("business_id", "created_at", "synced_at", at)
    start, end = F.col("at") - F.make_ym_interval(F.lit(1)), F.col("at") + F.make_dt_interval(F.lit(horizon))
    known = (F.col("created_at") < F.col("at")) & (F.col("synced_at") < F.col("at"))
    age = F.when(known, (F.unix_micros("at") - F.unix_micros("created_at")) / (DAY * 1e6))
    looks = rows.where((F.col("created_at") >= start) & (F.col("created_at") < end)).withColumn("age", age).groupBy("business_id", "at").agg(
        F.count("age").alias("orders"), F.min("age").alias("newest"), F.max("age").alias("oldest"),
        (F.count_if(F.col("created_at") >= F.col("at")) == 0).alias("silent"),
        *(F.log1p(F.count_if(F.col("age") < d)).alias(f"last_{d}") for d in RECENT)).where("orders > 0")
    gap = F.col("oldest") / F.col("orders")
    return looks.select(
        "business_id", "at", F.log1p("newest").alias("quiet"), F.log1p(gap).alias("pace"), F.log1p(F.col("newest") / (gap + 1)).alias("overdue"),
        F.log1p("oldest").alias("tenure"), *(f"last_{d}" for d in RECENT), F.col("silent").cast("double").alias("silent"))


def silence_risks(payments: DataFrame, businesses: DataFrame, as_of: dt.datetime, horizon: int = 60, looks: int = 5) -> DataFrame:
    """(business_id, risk): the chance that no paid order is created in the `horizon` days from `as_of` on.

    One row per known business with a paid order in the year before. Rows created or synced at `as_of` or
    later have no effect. Without any past look to learn from, every risk is 0.5.
    """
    days = [as_of - dt.timedelta(days=horizon * i) for i in range(looks + 1)]
    known = payments.where((F.col("created_at") < utc_timestamp_literal(as_of)) & (F.col("synced_at") < utc_timestamp_literal(as_of)))
    seen = activity(known, days, horizon).join(businesses.select("business_id").distinct(), "business_id", "left_semi")
    seen = cut_lineage(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(seen).select("business_id", "at", "features", "silent"), "activity")
    today = F.col("at") == utc_timestamp_literal(as_of)
    past, asked = seen.where(~today), seen.where(today)
    if past.isEmpty():
        return asked.select("business_id", F.lit(0.5).alias("risk"))
    model = LogisticRegression(labelCol="silent", regParam=0.001, maxIter=100).fit(past)
    return model.transform(asked).select("business_id", vector_to_array("probability")[1].alias("risk"))
