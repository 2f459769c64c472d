"""Helpdesk export to transcripts: parse, quarantine, clean, label, route.

Each export line is parsed on its own against a declared ticket shape; nothing is
grouped to build a transcript.  Cleaning, labelling and joining the messages of a
ticket happen inside its comments array with higher-order functions, so a transcript
costs one projection and no shuffle.  The only shuffle is the join to the routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings
from ..functions.jsontext import is_integer, is_object, single_json_value, with_parsed
from ..functions.text import clean_message

COMMENT_TYPE = "array<struct<author_id:bigint,body:string>>"
MESSAGE_SEPARATOR = "\n\n"


def _comment(c: Column) -> Column:
    author = F.try_variant_get(c, "$.author_id", "variant")
    return F.struct(
        F.when(is_integer(author), F.try_variant_get(c, "$.author_id", "bigint")).alias("author_id"),
        F.try_variant_get(c, "$.body", "string").alias("body"),
    )


def parse_export_lines(export: DataFrame, keep_text: bool = False) -> DataFrame:
    """Every export line with its parse: rejection reason (NULL when accepted) and fields.

    The raw text is kept for rejected lines, and for all lines when `keep_text`.

    A line is accepted when it is exactly one strict JSON object whose id is an integer.
    Rejections: 'invalid_json' (not one complete value, empty lines included),
    'not_object' (valid JSON of another type) and 'missing_id' (id absent, null or not
    an integer).
    """
    line = F.col("line")
    doc = F.col("doc")
    reason = (
        F.when(~single_json_value(line, doc), F.lit("invalid_json"))
        .when(~is_object(doc), F.lit("not_object"))
        .when(~is_integer(F.try_variant_get(doc, "$.id", "variant")), F.lit("missing_id"))
    )
    requester = F.try_variant_get(doc, "$.requester_id", "variant")
    comments = F.coalesce(
        F.transform(F.try_variant_get(doc, "$.comments", "array<variant>"), _comment),
        F.array().cast(COMMENT_TYPE),
    )
    parsed = with_parsed(
        export.select("line_id", "export_file", "line", F.try_parse_json(line).alias("doc")),
        {
            "reason": reason,
            "ticket_id": F.when(reason.isNull(), F.try_variant_get(doc, "$.id", "bigint")),
            "requester_id": F.when(is_integer(requester), F.try_variant_get(doc, "$.requester_id", "bigint")),
            "comments": comments,
            "created_at": F.try_to_timestamp(F.try_variant_get(doc, "$.created_at", "string")),
        },
    )
    return parsed.select(
        "line_id", "export_file",
        (line if keep_text else F.when(F.col("reason").isNotNull(), line)).alias("line"),
        "reason", "ticket_id", "requester_id", "comments", "created_at",
    )


def ticket_created(export: DataFrame) -> DataFrame:
    """Creation time of each accepted ticket (its earliest over repeated exports)."""
    return parse_export_lines(export).where(F.col("reason").isNull()).groupBy("ticket_id").agg(
        F.min("created_at").alias("created_at"))


def first_export_created(export: DataFrame) -> DataFrame:
    """Creation time of each accepted ticket as its lowest line has it; NULL if unreadable there."""
    return parse_export_lines(export).where(F.col("reason").isNull()).groupBy("ticket_id").agg(
        F.min_by("created_at", "line_id").alias("created_at"))


def scan_ticket_jsonl(export: DataFrame) -> DataFrame:
    """Accepted tickets: one row per accepted line, comments in array order."""
    return parse_export_lines(export).where(F.col("reason").isNull()).select(
        "line_id", "ticket_id", "requester_id", "comments"
    )


def quarantine_ticket_lines(export: DataFrame, with_text: bool = False) -> DataFrame:
    """Rejected lines with their reason (and raw text when asked for)."""
    cols = ["line_id", "export_file", "reason"] + (["line"] if with_text else [])
    return parse_export_lines(export).where(F.col("reason").isNotNull()).select(*cols)


def speaker(author_id: Column, requester_id: Column) -> Column:
    """'Merchant' when the author is the requester (two NULLs count as equal), else 'Agent'."""
    return F.when(author_id.eqNullSafe(requester_id), F.lit("Merchant")).otherwise(F.lit("Agent"))


def _messages(comments: Column, requester_id: Column) -> Column:
    """Labelled messages of the comments that survive cleaning, in array order."""
    labelled = F.transform(
        comments,
        lambda c: F.struct(
            speaker(c["author_id"], requester_id).alias("speaker"),
            clean_message(c["body"]).alias("cleaned"),
        ),
    )
    kept = F.filter(labelled, lambda m: m["cleaned"].isNotNull() & (m["cleaned"] != ""))
    return F.transform(kept, lambda m: F.concat(m["speaker"], F.lit(":\n"), m["cleaned"]))


def with_transcript(tickets: DataFrame) -> DataFrame:
    """Adds `transcript` (messages joined by a blank line, '' when none) and `kept`."""
    messages = _messages(F.col("comments"), F.col("requester_id"))
    return tickets.withColumn("_messages", messages).withColumn(
        "transcript", F.coalesce(F.array_join("_messages", MESSAGE_SEPARATOR), F.lit(""))
    ).withColumn("kept", F.size("_messages").cast("int")).drop("_messages")


def clean_messages(tickets: DataFrame) -> DataFrame:
    """One row per comment with a body: its 0-based position and cleaned text."""
    return (
        tickets.select("line_id", F.posexplode("comments").alias("pos", "c"))
        .where(F.col("c.body").isNotNull())
        .select("line_id", F.col("pos").cast("int").alias("pos"), clean_message(F.col("c.body")).alias("cleaned"))
    )


def label_speakers(tickets: DataFrame) -> DataFrame:
    """One row per comment that survives cleaning, with its speaker and message text."""
    rows = tickets.select("line_id", "requester_id", F.posexplode("comments").alias("pos", "c")).where(
        F.col("c.body").isNotNull()
    )
    cleaned = clean_message(F.col("c.body"))
    who = speaker(F.col("c.author_id"), F.col("requester_id"))
    return (
        rows.select("line_id", F.col("pos").cast("int").alias("pos"), who.alias("speaker"), cleaned.alias("cleaned"))
        .where(F.col("cleaned") != "")
        .select("line_id", "pos", "speaker", F.concat("speaker", F.lit(":\n"), "cleaned").alias("message"))
    )


def drop_empty_comments(tickets: DataFrame) -> DataFrame:
    """Per accepted line: comments in the array and comments kept as messages."""
    return with_transcript(tickets).select(
        "line_id", F.size("comments").cast("int").alias("comments"), "kept"
    )


def assemble_transcript(tickets: DataFrame) -> DataFrame:
    return with_transcript(tickets).select("line_id", "ticket_id", "transcript")


def route_segment(route_file: Column) -> Column:
    """Segment named by a route file ('<segment>_conversations.csv'); NULL if unknown."""
    suffix = settings.ROUTE_FILE_SUFFIX
    name = F.when(route_file.endswith(suffix),
                  F.expr(f"substring(route_file, 1, length(route_file) - {len(suffix)})"))
    return F.when(name.isin(*settings.SEGMENT_ORDER), name)


def segment_priority(segment: Column) -> Column:
    expr = None
    for i, name in enumerate(settings.SEGMENT_ORDER):
        expr = (F.when(segment == name, F.lit(i)) if expr is None else expr.when(segment == name, F.lit(i)))
    return expr


def scan_segment_routes(routes: DataFrame) -> DataFrame:
    """Route rows with the segment taken from the file name; other columns kept."""
    return routes.withColumn("business_type", route_segment(F.col("route_file")))


def first_route_per_ticket(routes: DataFrame) -> DataFrame:
    """One route per ticket: highest-priority segment, then lowest seq.

    A min over (priority, seq, ...) structs aggregates partially on the map side, so a
    ticket listed many times never gathers its rows in one task.
    """
    typed = scan_segment_routes(routes).where(F.col("business_type").isNotNull())
    best = F.min(F.struct(
        segment_priority(F.col("business_type")).alias("p"), "seq", "business_id",
        "business_order_count", "business_type",
    ))
    return typed.groupBy("ticket_id").agg(best.alias("r")).select(
        "ticket_id", "r.seq", "r.business_id", "r.business_order_count", "r.business_type"
    )


def build_transcripts(tickets: DataFrame, first_routes: DataFrame) -> DataFrame:
    """Transcripts of routed ticket lines, with business and segment from the route."""
    routed = tickets.join(first_routes.drop("seq"), "ticket_id", "inner")
    return with_transcript(routed).select(
        "line_id", "ticket_id", "business_id", "business_order_count", "business_type",
        F.col("transcript").alias("cleaned_conversation"),
    )


def route_coverage(tickets: DataFrame, first_routes: DataFrame) -> DataFrame:
    """Distinct ticket ids routed, exported but unrouted, and listed but not exported."""
    exported = tickets.select("ticket_id").distinct().withColumn("e", F.lit(True))
    listed = first_routes.select("ticket_id").withColumn("r", F.lit(True))
    outcome = (
        F.when(F.col("e") & F.col("r"), F.lit("routed"))
        .when(F.col("e"), F.lit("unrouted"))
        .otherwise(F.lit("not_exported"))
    )
    counts = exported.join(listed, "ticket_id", "full_outer").groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("tickets")
    )
    names = tickets.sparkSession.createDataFrame(
        [("routed",), ("unrouted",), ("not_exported",)], "outcome string")
    return names.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"))


def input_ticket_ids(routes: DataFrame) -> DataFrame:
    return routes.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("route_rows"), F.count_distinct("route_file").alias("segments")
    )


def duplicate_ticket_exports(export: DataFrame) -> DataFrame:
    """Tickets accepted on two or more lines; variants counts distinct raw line texts.

    Lines are compared by their SHA-256 digest, which keeps the shuffled rows small.
    """
    parsed = parse_export_lines(export, keep_text=True).where(F.col("reason").isNull())
    return (
        parsed.groupBy("ticket_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(F.sha2("line", 256)).alias("variants"))
        .where(F.col("lines") >= 2)
    )


def requester_routes(tickets: DataFrame, users: DataFrame, contacts: DataFrame) -> DataFrame:
    """Routes tickets to the directory business whose main or contact e-mail equals the
    requester's address exactly; first by segment order, then lowest business id.

    `contacts` is the long (business_id, business_type, order_count, email) table of the
    directory (see `directory.contact_rows`).  A min over (priority, business_id) picks one
    claimant per address before the join, so an address that many businesses share adds no rows.
    """
    requests = (
        tickets.select("ticket_id", "requester_id").where(F.col("requester_id").isNotNull())
        .join(users.select(F.col("user_id").alias("requester_id"), "email"), "requester_id", "inner")
        .where(F.col("email").isNotNull())
    )
    claim = F.struct(segment_priority(F.col("business_type")).alias("p"), "business_id", "business_type", "order_count")
    claims = contacts.where(F.col("email").isNotNull()).groupBy("email").agg(F.min(claim).alias("claim"))
    return (
        requests.join(claims, "email", "inner")
        .groupBy("ticket_id").agg(F.min(F.struct("claim", F.col("email").alias("requester_email"))).alias("m"))
        .select("ticket_id", "m.claim.business_id", "m.claim.business_type",
                F.col("m.claim.order_count").alias("business_order_count"), "m.requester_email")
    )
