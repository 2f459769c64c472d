"""Ticket forecasts against repeating the past. All counts are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ticketlens.operators.forecast import forecast_tickets

AS_OF = dt.date(2024, 6, 1)
SCHEMA = "tag_name string, day date, tickets long"


def made_up_counts():
    """Quiet weekends, and tags that differ in how many tickets they bring."""
    draw = random.Random(2)
    rate = lambda tag, day: (1 + tag) * (0.2 if day.weekday() > 4 else 1)
    return {(f"t{tag}", day): sum(draw.random() < rate(tag, day) / 20 for _ in range(20))
            for tag in range(6) for day in (AS_OF + dt.timedelta(days=i) for i in range(-200, 28))}


def forecast(spark, counts):
    df = spark.createDataFrame([(tag, day, n) for (tag, day), n in counts.items() if n], SCHEMA)
    return {(r.tag_name, r.day): r.expected for r in forecast_tickets(df, AS_OF).collect()}


def test_forecast_beats_repeating_the_past_and_ignores_the_future(spark):
    counts = made_up_counts()
    got = forecast(spark, counts)
    assert set(got) == {key for key in counts if key[1] >= AS_OF}
    month = dt.timedelta(days=28)
    missed = sum((e - counts[key]) ** 2 for key, e in got.items())
    repeated = sum((counts[tag, day - month] - counts[tag, day]) ** 2 for tag, day in got)
    assert missed <= 0.7 * repeated
    past = {key: n for key, n in counts.items() if key[1] < AS_OF}
    again = forecast(spark, past)
    assert set(again) == set(got) and all(abs(again[k] - e) < 1e-9 for k, e in got.items())


def test_forecast_of_a_new_tag_and_of_nothing(spark):
    got = forecast(spark, {("a", AS_OF - dt.timedelta(days=1)): 2, ("b", AS_OF): 5})
    assert len(got) == 28 and {tag for tag, _ in got} == {"a"} and all(e >= 0 for e in got.values())
    assert forecast_tickets(spark.createDataFrame([], SCHEMA), AS_OF).where(F.lit(True)).count() == 0
