"""Scans of the raw file formats: segment CSVs, ticket JSON lines, report CSVs and the
taxonomy JSON.  Each returns the same columns as the matching table scan, so every job
runs unchanged on files or on tables."""

from __future__ import annotations

import functools
import warnings
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import settings
from .tables import TABLE_SCHEMAS

TRANSCRIPT_FILES = "{}_conversations.json"  # a file, or a folder of part files, for each segment

# CSV dialect of the reports: quotes doubled, newlines kept inside quoted cells, empty
# text written as "" and read back as '', no white space trimming.
REPORT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Report cells are never NULL, so reading maps no text to NULL: an empty cell, quoted or
# not, comes back as ''.  (The NUL character does not occur in report text.)
REPORT_CSV_READ_OPTIONS = {**REPORT_CSV_OPTIONS, "nullValue": "\u0000"}

ROUTE_CSV_SCHEMA = "ticket_id bigint, business_id bigint, business_order_count bigint"


def scan_ticket_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Helpdesk export files (JSON lines) as (line_id, export_file, line).

    Lines are read as text, never with the JSON reader, which would split a line holding
    an array into several rows.  line_id counts all lines in the order of file paths and
    positions, however Spark splits the files or packs them into tasks: the lines of every
    split are counted first, and their running sum is where the next split starts.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_name").alias("export_file"), F.monotonically_increasing_id().alias("read"), F.col("value").alias("line"))
    splits = lines.groupBy("path", "start").agg(F.count("*").alias("n"), F.min("read").alias("first"))
    in_order = Window.orderBy("path", "start").rowsBetween(Window.unboundedPreceding, -1)  # one row for each split
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(in_order), F.lit(0)) - F.col("first")).drop("n", "first")
    return lines.join(splits, ["path", "start"]).select((F.col("read") + F.col("before")).alias("line_id"), "export_file", "line")


def scan_segment_csv(spark: SparkSession, path: str, ticket_id_column: str = "Id") -> DataFrame:
    """Segment route CSV files as route rows; the file name becomes route_file.

    The ticket id column (`Id` in the exported files) becomes ticket_id; extra columns
    pass through as text.  Each file is read by its own header, so the order of columns may
    differ; a column that a file lacks is NULL there.  Files are read unsplit (one task per
    file) and in the order of their names, so seq follows the row order.
    """
    def scan(place: str) -> DataFrame:
        return spark.read.options(**REPORT_CSV_READ_OPTIONS).option("inferSchema", "false").csv(place)

    parts = [scan(unquote(f)).withColumn("route_file", F.col("_metadata.file_name")) for f in sorted(scan(path).inputFiles())]
    rows = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).withColumn(
        "seq", F.monotonically_increasing_id())
    if ticket_id_column in rows.columns and ticket_id_column != "ticket_id":
        rows = rows.withColumnRenamed(ticket_id_column, "ticket_id")
    for name in ("ticket_id", "business_id", "business_order_count"):
        if name in rows.columns:
            rows = rows.withColumn(name, F.col(name).try_cast("bigint"))
    return rows


def scan_transcript_json(spark: SparkSession, folder: str) -> DataFrame:
    """Transcripts of every segment from `<segment>_conversations.json`, each a file or a folder of files.

    Every file holds one JSON array of objects, on one line or many.  Missing keys give NULL, other
    keys are ignored.  A segment without a file gives a warning and no rows.
    """
    schema = "Id bigint, business_id bigint, business_order_count bigint, cleaned_conversation string"
    parts = [spark.createDataFrame([], schema).withColumn("business_type", F.lit(None).cast("string"))]
    for segment in settings.SEGMENT_ORDER:
        path = f"{folder}/{TRANSCRIPT_FILES.format(segment)}"
        try:
            rows = spark.read.schema(schema).option("multiLine", "true").json(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            warnings.warn(f"no transcripts for segment {segment}: {path} does not exist", stacklevel=2)
            continue
        parts.append(rows.withColumn("business_type", F.lit(segment)))
    return functools.reduce(DataFrame.unionByName, parts).select(
        F.col("Id").alias("ticket_id"), "business_id", "business_order_count", "business_type", "cleaned_conversation")


def scan_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """An earlier report CSV with every cell as text ('' for empty cells, quoted or not)."""
    cells = spark.read.schema(TABLE_SCHEMAS["prior_report"]).options(**REPORT_CSV_READ_OPTIONS).csv(path)
    return cells.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cells.columns])


def scan_taxonomy_json(spark: SparkSession, path: str, root_key: str = "Standardized_Issue_Tags") -> DataFrame:
    """The tag list from a JSON document holding it under one root key."""
    entry = "struct<tag_name:string,definition:string,raw_tags:array<string>>"
    doc = spark.read.schema(f"`{root_key}` array<{entry}>").option("multiLine", "true").json(path)
    return doc.select(F.inline(F.col(root_key)))
