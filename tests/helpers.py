"""Builds small input tables in memory for tests."""

import datetime as dt
from decimal import Decimal

from ticketlens.sources.tables import TABLE_SCHEMAS


class MemoryTables:
    """Input tables from lists of tuples; absent tables are empty."""

    def __init__(self, spark, **rows):
        self.spark = spark
        self.rows = rows

    def __getattr__(self, name):
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.spark.createDataFrame(self.rows.get(name, []), TABLE_SCHEMAS[name])


def ts(text):
    return dt.datetime.fromisoformat(text)


def eur(text):
    return Decimal(text)
