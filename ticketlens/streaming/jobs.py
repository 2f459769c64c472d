"""Streaming jobs: transcripts as export lines arrive, issue rows as model replies arrive,
and daily paid totals as payment rows land.

Each job reads its table as a file stream, keeps progress in a checkpoint folder and
writes every micro-batch to its own `batch_id=<n>` folder with overwrite, so a batch
replayed after a stop rewrites itself instead of duplicating rows.  Keyed results that
later batches can change are merged on read: the current row of a key is the one from
the latest batch that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings
from ..functions.time import utc_date
from ..operators import replies as rp
from ..operators import tickets as tk
from ..session import new_run_dir
from ..sources import sinks
from ..sources.tables import TABLE_SCHEMAS, Tables, table_path


def _stream(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    """A file stream of one table.  `path` is a folder of Parquet files, or a single
    file, in which case its folder is watched for that file name only."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    is_folder = place.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(place)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if path.endswith(".parquet") and not is_folder:
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder or ".")
    return reader.parquet(path)


def _run(stream: DataFrame, out_dir: str, handle, output_mode: str = "append") -> None:
    """Process everything available now, one idempotent batch at a time, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each key from the latest batch that wrote the key."""
    latest = df.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return df.join(latest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def run_ticket_export_stream(spark: SparkSession, base_dir: str, out_dir: str,
                             export_path: str | None = None, max_files: int | None = None) -> None:
    """Build transcripts as export files arrive; routes are a static table.

    Every line is parsed and routed on its own, so any batch split gives the same rows.
    Rejected lines go to `quarantine/`, transcripts to `transcripts/`, per batch.
    """
    routes = tk.first_route_per_ticket(Tables(spark, base_dir).ticket_routes)
    lines = _stream(spark, export_path or table_path(base_dir, "ticket_export"), "ticket_export", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = tk.parse_export_lines(batch).persist()   # parsed once, read by both writes
        parsed.where(F.col("reason").isNotNull()).select("line_id", "export_file", "reason", "line").write.mode(
            "overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        tickets = parsed.where(F.col("reason").isNull()).select("line_id", "ticket_id", "requester_id", "comments")
        tk.build_transcripts(tickets, routes).write.mode("overwrite").parquet(
            f"{out_dir}/transcripts/batch_id={batch_id}")
        parsed.unpersist()

    _run(lines, out_dir, handle)


TRANSCRIPT_SCHEMA = ("line_id bigint, ticket_id bigint, business_id bigint, business_order_count bigint, "
                     "business_type string, cleaned_conversation string")


def read_stream_transcripts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/transcripts").select(*spark.createDataFrame([], TRANSCRIPT_SCHEMA).columns)


def ticket_export_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transcripts built by the streaming job in a fresh run folder, read back."""
    out_dir = new_run_dir(spark, "ticket-stream")
    run_ticket_export_stream(spark, base_dir, out_dir)
    return read_stream_transcripts(spark, out_dir)


def run_analysis_reply_stream(spark: SparkSession, base_dir: str, out_dir: str, replies_path: str | None = None,
                              max_files: int | None = None, max_attempts: int = settings.MAX_ATTEMPTS) -> None:
    """Keep each ticket's flattened issue rows current as replies arrive in any order.

    The streaming state holds, per ticket, the best valid reply so far: the minimum of
    (attempt, reply_id) over valid replies, so a lower attempt arriving late replaces
    the choice and a reply logged twice changes nothing.  Each batch rewrites the rows
    of the tickets it touched.
    """
    replies = _stream(spark, replies_path or table_path(base_dir, "analysis_replies"), "analysis_replies", max_files)
    parsed = rp.with_analysis_fields(replies.where(F.col("attempt").between(1, max_attempts)))
    best = parsed.where(F.col("valid")).groupBy("ticket_id").agg(
        F.min(F.struct("attempt", "reply_id", "reply")).alias("best"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        chosen = rp.parse_analyses(batch.select(
            F.col("best.reply_id").alias("reply_id"), "ticket_id", F.col("best.attempt").alias("attempt"),
            F.col("best.reply").alias("reply"), F.lit(None).cast("string").alias("call_error")))
        rp.explode_issues(chosen).write.mode("overwrite").parquet(f"{out_dir}/issues/batch_id={batch_id}")

    _run(best, out_dir, handle, output_mode="update")


def read_stream_issue_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_dir}/issues")
    return _latest_per_key(rows, ["ticket_id"]).select(
        "ticket_id", "position", "summary", "raw_discovery_tags", *rp.ISSUE_FIELDS)


def analysis_reply_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue rows maintained by the streaming job in a fresh run folder, read back."""
    out_dir = new_run_dir(spark, "reply-stream")
    run_analysis_reply_stream(spark, base_dir, out_dir)
    return read_stream_issue_rows(spark, out_dir)


def run_paid_totals_stream(spark: SparkSession, base_dir: str, out_dir: str, payments_path: str | None = None,
                           max_files: int | None = None) -> None:
    """Daily paid counts and EUR per business kept current as payment rows land.

    Each batch writes the totals of its own rows, and readers add the batches up.  So the
    stream keeps no state, and no row is too late or too far in the future to count.
    """
    payments = _stream(spark, payments_path or table_path(base_dir, "payments"), "payments", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        paid_totals(batch).write.mode("overwrite").parquet(f"{out_dir}/totals/batch_id={batch_id}")

    _run(payments, out_dir, handle)


def read_stream_paid_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/totals").groupBy("business_id", "day").agg(
        F.sum("orders").alias("orders"), F.sum("amount_eur").cast("decimal(28,2)").alias("amount_eur"))


def paid_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily paid totals maintained by the streaming job in a fresh run folder, read back."""
    out_dir = new_run_dir(spark, "paid-stream")
    run_paid_totals_stream(spark, base_dir, out_dir)
    return read_stream_paid_totals(spark, out_dir)


def paid_totals(payments: DataFrame) -> DataFrame:
    """The same daily totals computed in one batch over a whole table."""
    return (
        payments.where((F.col("status") == "paid") & F.col("business_id").isNotNull())
        .groupBy("business_id", utc_date(F.col("created_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_eur").cast("decimal(28,2)").alias("amount_eur"))
    )


# What each stream writes: its folder, its columns, and the key that a later batch replaces or adds to.
ISSUE_ROW_SCHEMA = "ticket_id bigint, position int, summary string, raw_discovery_tags string, " + ", ".join(f"{c} string" for c in rp.ISSUE_FIELDS)
TOTALS_SCHEMA = "business_id bigint, day date, orders bigint, amount_eur decimal(28,2)"
OUTPUTS = {
    "transcripts": ("transcripts", TRANSCRIPT_SCHEMA, ["line_id"]),
    "issues": ("issues", ISSUE_ROW_SCHEMA, ["ticket_id"]),
    "paid_totals": ("totals", TOTALS_SCHEMA, ["business_id", "day"]),
}


def _last_finished_batch(spark: SparkSession, folder: str) -> int:
    """The latest batch that was written to its end, or -1.  Batches follow each other, so all before it are whole."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found or []), default=-1)


def _merged(rows: DataFrame, stream: str) -> DataFrame:
    """One current row per key, with the latest batch that it includes."""
    _, schema, keys = OUTPUTS[stream]
    if stream == "paid_totals":
        return rows.groupBy(*keys).agg(F.sum("orders").alias("orders"), F.sum("amount_eur").cast("decimal(28,2)").alias("amount_eur"), F.max("batch_id").alias("batch_id"))
    return rows.join(rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id")), [*keys, "batch_id"], "left_semi")


def _current_rows(spark: SparkSession, out_dir: str, stream: str) -> DataFrame:
    folder, schema, _ = OUTPUTS[stream]
    schema += ", batch_id bigint"
    compacted = sinks.read_current(spark, f"{out_dir}/current/{stream}", schema)
    included = compacted.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    last = _last_finished_batch(spark, f"{out_dir}/{folder}")
    batches = sinks.read_optional(spark, f"{out_dir}/{folder}", schema)
    return _merged(compacted.unionByName(batches.where((F.col("batch_id") > included) & (F.col("batch_id") <= last))), stream)


def read_current_output(spark: SparkSession, out_dir: str, stream: str) -> DataFrame:
    """The current rows of a stream's output: its compacted table and the batches finished since."""
    return _current_rows(spark, out_dir, stream).drop("batch_id")


def compact_output(spark: SparkSession, out_dir: str, stream: str) -> DataFrame:
    """Bring the current table of a stream's output up to its last finished batch, and return its rows.

    `stream` is a key of OUTPUTS.  Only batches that the table lacks are read.  Each of its rows carries
    the latest batch it includes, so the table itself tells where to go on, and its new version appears at
    once: compacting may be stopped, repeated or left out at any time, while the stream goes on.  Batch
    folders stay for running readers; those that the table includes are no longer needed.
    """
    table = f"{out_dir}/current/{stream}"
    sinks.replace_current(_current_rows(spark, out_dir, stream), table)
    return sinks.read_current(spark, table, OUTPUTS[stream][1])


def compact_stream_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current tables of all three streams, run and compacted in fresh folders, as one table with the stream's name."""
    runs = {"transcripts": run_ticket_export_stream, "issues": run_analysis_reply_stream, "paid_totals": run_paid_totals_stream}
    tables = []
    for stream, run in runs.items():
        out_dir = new_run_dir(spark, f"compacted-{stream}")
        run(spark, base_dir, out_dir)
        tables.append(compact_output(spark, out_dir, stream).withColumn("stream", F.lit(stream)))
    columns = ["stream", "line_id", "ticket_id", "position", "business_id", "day", "business_order_count", "business_type", "cleaned_conversation",
               "summary", "raw_discovery_tags", *rp.ISSUE_FIELDS, "orders", "amount_eur"]
    transcripts, issues, totals = tables
    return transcripts.unionByName(issues, True).unionByName(totals, True).select(*columns)
