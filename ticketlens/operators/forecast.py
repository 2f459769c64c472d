"""How many tickets each standard tag will bring, from the tickets it brought before.

A forecast is the tag's mean over its latest days, times how busy that weekday is. How many days back the
mean should reach is learnt by forecasting periods that have passed already.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

WINDOWS = (14, 28, 56, 112, 224, 448)  # days that a mean may reach back
TRIALS = 3  # past periods forecast to choose among them
STEADY = 30  # tickets added to each weekday, so that few tickets make no pattern


def _forecasts(counts: DataFrame, first: dt.date, origin: dt.date, horizon: int, windows: tuple[int, ...]) -> DataFrame:
    """(tag_name, days, day, expected) for each of `windows`, from the days in [first, origin) only."""
    span = (origin - first).days
    known = counts.where(F.col("day") < F.lit(origin))
    ago = F.datediff(F.lit(origin), "day")
    means = [F.struct(F.lit(w).alias("days"), (F.coalesce(F.sum(F.when(ago <= w, F.col("tickets"))), F.lit(0)) / float(min(w, span))).alias("mean")) for w in windows]
    levels = known.groupBy("tag_name").agg(F.array(*means).alias("means")).select("tag_name", F.inline("means"))
    weeks = known.where(ago <= span // 7 * 7)
    busy = lambda weekday: F.sum(F.when(F.dayofweek("day") == weekday, F.col("tickets")).otherwise(0)) + STEADY
    factors = weeks.agg(F.array(*(busy(d) / (F.sum("tickets") / 7 + STEADY) for d in range(1, 8)))).scalar()
    days = F.sequence(F.lit(origin), F.lit(origin + dt.timedelta(days=horizon - 1)))
    ahead = levels.select("*", F.explode(days).alias("day")).withColumn("factors", factors)
    return ahead.select("tag_name", "days", "day", (F.col("mean") * F.coalesce(F.get("factors", F.dayofweek("day") - 1), F.lit(1.0))).alias("expected"))


def forecast_tickets(daily: DataFrame, as_of: dt.date, horizon: int = 28) -> DataFrame:
    """(tag_name, day, expected) for every tag seen before `as_of` and each of the `horizon` days from then on.

    `daily` has tag_name, day and tickets, days without tickets left out. Days from `as_of` on have no effect.
    """
    counts = cut_lineage(daily.where(F.col("day") < F.lit(as_of)).select("tag_name", "day", "tickets"), "daily-tickets")
    first = counts.agg(F.min("day")).first()[0] or as_of - dt.timedelta(days=1)
    origins = [as_of - dt.timedelta(days=horizon * i) for i in range(1, TRIALS + 1)]
    trials = [_forecasts(counts, first, o, horizon, WINDOWS) for o in origins if o > first]
    best = max(WINDOWS)
    if trials:
        tried = trials[0]
        for more in trials[1:]:
            tried = tried.unionByName(more)
        miss = F.col("expected") - F.coalesce("tickets", F.lit(0))
        errors = tried.join(counts, ["tag_name", "day"], "left").groupBy("days").agg(F.sum(miss * miss).alias("error"))
        best = errors.agg(F.min_by("days", F.struct(F.round("error", 6), "days"))).first()[0] or best
    return _forecasts(counts, first, as_of, horizon, (best,)).drop("days")
