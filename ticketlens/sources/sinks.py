"""Writers of the job outputs.

Overwrites replace a whole output folder.  Incremental tables are folders of committed
runs (`run_id=<id>/`): each append writes a new run folder through Spark's output
committer, so a run that dies before its commit leaves no rows behind, and a reader of
the table sees only whole runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings
from .files import REPORT_CSV_OPTIONS, TRANSCRIPT_FILES

VERSION_SCHEMA = "version bigint, folder string"


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row, NULL fields written as null; replaces earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_text_column(df: DataFrame, column: str, path: str) -> None:
    """Lines of one text column (for example pre-rendered JSON); replaces earlier output."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Parquet partitioned by one column; replaces the whole earlier output."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(by).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_report_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Report cells as CSV with a header per file, quotes doubled, newlines kept.

    `files=1` gives the single file a spreadsheet opens; by default the export keeps the
    parallelism of its input.
    """
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").options(**REPORT_CSV_OPTIONS).csv(path)


def _array_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of a JSON array that holds the partition's objects."""
    before = "["
    for batch in batches:
        lines = []
        for value in batch.column(0).to_pylist():
            lines.append(before + value)
            before = ","
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
    yield pa.RecordBatch.from_arrays([pa.array(["[]" if before == "[" else "]"])], ["value"])


def write_transcript_json(transcripts: DataFrame, folder: str) -> None:
    """Transcripts as JSON arrays of objects, in one `<segment>_conversations.json` for each segment.

    Each is a folder of part files, and every part file is a whole array.  Store `transcripts`
    first: it is read once for each segment.
    """
    entry = F.to_json(F.struct(F.col("ticket_id").alias("Id"), "business_id", "business_order_count", "cleaned_conversation"),
                      {"ignoreNullFields": "false"})
    for segment in settings.SEGMENT_ORDER:
        rows = transcripts.where(F.col("business_type") == segment).select(entry.alias("value"))
        rows.mapInArrow(_array_lines, "value string").write.mode("overwrite").text(f"{folder}/{TRANSCRIPT_FILES.format(segment)}")


def read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or an empty one with `schema` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_current(df: DataFrame, table_path: str) -> None:
    """Make `df` the current version of a maintained table; `df` may read the version before.

    The rows go to a folder of their own, and only then does the table's version log name it, so
    a stopped write leaves the earlier version current.  Earlier folders stay for running readers.
    """
    spark, folder = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{table_path}/rows/{folder}")
    log = read_optional(spark, f"{table_path}/versions", VERSION_SCHEMA)
    number = log.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0] + 1
    spark.createDataFrame([(number, folder)], VERSION_SCHEMA).write.mode("append").parquet(f"{table_path}/versions")


def read_current(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The current version of a maintained table, empty before its first write."""
    folder = read_optional(spark, f"{table_path}/versions", VERSION_SCHEMA).agg(F.max_by("folder", "version")).first()[0]
    return spark.read.schema(schema).parquet(f"{table_path}/rows/{folder}") if folder else spark.createDataFrame([], schema)


def append_run(df: DataFrame, table_path: str, run_id: str | None = None) -> str:
    """Append rows as one committed run folder of an incremental table; returns its id.

    Writing a run id that already exists replaces that run, so replaying a run (for
    example a streaming batch id) is idempotent.
    """
    run_id = run_id or uuid.uuid4().hex
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/run_id={run_id}")
    return run_id


def read_runs(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """All committed runs of an incremental table, without the run id column."""
    columns = spark.createDataFrame([], schema).columns
    return read_optional(spark, table_path, schema).select(*columns)
