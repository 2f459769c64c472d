"""Model replies: unwrapping, strict validation, attempt outcomes and flattening.

Replies are validated JVM-side with variant expressions; the choice of the first valid
attempt per ticket is a min over (attempt, reply_id) structs, which aggregates partially
and is unaffected by rows logged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import settings
from ..functions.jsontext import kind, objects_as_text, with_parsed, with_strict_object, with_unwrapped
from ..functions.text import trim_ws

ISSUE_FIELDS = (
    "category", "subcategory", "user_intent_failed", "error_code", "system_message",
    "affected_component", "description", "resolution", "root_cause_hypothesis",
)


def unwrap_responses(analysis: DataFrame, tagging: DataFrame) -> DataFrame:
    a = analysis.select(F.lit("analysis").alias("source"), "reply_id", "reply")
    t = tagging.select(F.lit("tagging").alias("source"), "reply_id", "reply")
    return with_unwrapped(a.unionByName(t), "reply", "unwrapped").select("source", "reply_id", "unwrapped")


def _typed_array(value, element_kind: str):
    """True when `value` is an array whose every element has the given kind prefix."""
    elements = F.try_variant_get(value, "$", "array<variant>")
    return F.coalesce(
        kind(value).startswith("ARRAY")
        & F.forall(elements, lambda e: F.coalesce(kind(e).startswith(element_kind), F.lit(False))),
        F.lit(False),
    )


def with_analysis_fields(df: DataFrame, reply: str = "reply") -> DataFrame:
    """Adds (valid, summary, tags, issues) for issue-extraction replies.

    Valid: exactly one strict JSON object whose summary is a string, whose
    technical_issues is present and an array of objects or null, and whose
    raw_discovery_tags is absent, null or an array of strings.  A NULL reply is invalid.
    """
    df = with_strict_object(with_unwrapped(df, reply, "_text"), "_text", "_doc")
    df = df.select(
        "*",
        F.try_variant_get("_doc", "$.summary", "variant").alias("_summary"),
        F.try_variant_get("_doc", "$.technical_issues", "variant").alias("_issues"),
        F.try_variant_get("_doc", "$.raw_discovery_tags", "variant").alias("_tags"),
    )
    summary, issues, tags = F.col("_summary"), F.col("_issues"), F.col("_tags")
    valid = F.coalesce(
        F.col("_doc").isNotNull()
        & (kind(summary) == "STRING")
        & issues.isNotNull()
        & ((kind(issues) == "VOID") | _typed_array(issues, "OBJECT"))
        & (tags.isNull() | (kind(tags) == "VOID") | _typed_array(tags, "STRING")),
        F.lit(False),
    )
    empty_tags = F.array().cast("array<string>")
    df = with_parsed(df, {"valid": valid})
    return df.select(
        *[c for c in df.columns if not c.startswith("_")],
        F.when(F.col("valid"), F.try_variant_get(summary, "$", "string")).alias("summary"),
        F.when(F.col("valid"), F.coalesce(F.try_variant_get(tags, "$", "array<string>"), empty_tags)).alias("tags"),
        F.when(F.col("valid"), objects_as_text(F.col("_text"), "technical_issues", ISSUE_FIELDS)).alias("issues"),
    )


def parse_analyses(replies: DataFrame) -> DataFrame:
    """Every analysis reply row with its validity, summary, tags and parsed issues."""
    parsed = with_analysis_fields(replies.select("reply_id", "ticket_id", "attempt", "call_error", "reply"))
    return parsed.select(
        "reply_id", "ticket_id", "attempt", "call_error", "valid", "summary", "tags", "issues",
        F.when(F.col("valid"), F.coalesce(F.size("issues"), F.lit(0))).cast("int").alias("issue_count"),
    )


def attempt_outcomes(parsed: DataFrame, max_attempts: int = settings.MAX_ATTEMPTS) -> DataFrame:
    """Per ticket: the first valid reply among attempts 1..max_attempts (by attempt, then
    reply_id) gives status 'ok' with that reply and attempt; otherwise 'failed' with the
    largest attempt seen and the last error."""
    considered = parsed.where(F.col("attempt").between(1, max_attempts))
    first_valid = F.min(F.when(F.col("valid"), F.struct("attempt", "reply_id")))
    last_seen = F.max(F.struct(
        "attempt", "reply_id",
        F.coalesce(F.col("call_error"), F.lit("reply is not a valid analysis")).alias("error"),
    ))
    grouped = considered.groupBy("ticket_id").agg(first_valid.alias("ok"), last_seen.alias("last"))
    ok = F.col("ok").isNotNull()
    return grouped.select(
        "ticket_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, F.col("ok.attempt")).otherwise(F.col("last.attempt")).cast("int").alias("attempts"),
        F.when(ok, F.col("ok.reply_id")).alias("reply_id"),
        F.when(~ok, F.col("last.error")).alias("last_error"),
    )


def enrichment_outcomes(parsed: DataFrame, max_attempts: int = settings.MAX_ATTEMPTS) -> DataFrame:
    return attempt_outcomes(parsed, max_attempts).select("ticket_id", "status", "attempts", "reply_id")


def failed_analyses(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("status") == "failed").select("ticket_id", "attempts")


def chosen_analyses(parsed: DataFrame, max_attempts: int = settings.MAX_ATTEMPTS) -> DataFrame:
    """The first valid parsed reply of every ticket, by the same rule as `attempt_outcomes`.

    The fields travel with the choice, so the log is read and parsed once."""
    fields = F.struct("reply_id", "summary", "tags", "issues", "issue_count")
    return (
        parsed.where(F.col("valid") & F.col("attempt").between(1, max_attempts))
        .groupBy("ticket_id").agg(F.min_by(fields, F.struct("attempt", "reply_id")).alias("c"))
        .select("ticket_id", "c.*")
    )


def join_raw_tags(chosen: DataFrame) -> DataFrame:
    """Discovery tags as one text joined by a bare ',' ('' when none), and their count."""
    return chosen.select(
        "ticket_id",
        F.coalesce(F.array_join("tags", ","), F.lit("")).alias("raw_discovery_tags"),
        F.size("tags").cast("int").alias("tag_count"),
    )


def explode_issues(chosen: DataFrame) -> DataFrame:
    """One row per technical issue of each chosen reply, or one placeholder row at
    position 0 with all nine issue fields '' when there are none."""
    rows = chosen.select(
        "ticket_id", "summary",
        F.coalesce(F.array_join("tags", ","), F.lit("")).alias("raw_discovery_tags"),
        F.posexplode_outer("issues").alias("pos", "issue"),
    )
    fields = [F.coalesce(F.col("issue")[name], F.lit("")).alias(name) for name in ISSUE_FIELDS]
    return rows.select(
        "ticket_id",
        F.coalesce(F.col("pos"), F.lit(0)).cast("int").alias("position"),
        "summary", "raw_discovery_tags", *fields,
    )


def with_tag_fields(df: DataFrame, reply: str = "reply") -> DataFrame:
    """Adds (valid, tag_names) for tagging replies: one strict JSON object whose
    tag_names is absent (read as '') or a string."""
    df = with_strict_object(with_unwrapped(df, reply, "_text"), "_text", "_doc")
    df = df.withColumn("_names", F.try_variant_get("_doc", "$.tag_names", "variant"))
    names = F.col("_names")
    valid = F.coalesce(F.col("_doc").isNotNull() & (names.isNull() | (kind(names) == "STRING")), F.lit(False))
    df = with_parsed(df, {"valid": valid})
    return df.select(
        *[c for c in df.columns if not c.startswith("_")],
        F.when(F.col("valid"), F.coalesce(F.try_variant_get(names, "$", "string"), F.lit(""))).alias("tag_names"),
    )


def parse_tag_names(replies: DataFrame) -> DataFrame:
    return with_tag_fields(replies.select("reply_id", "ticket_id", "attempt", "reply")).select(
        "reply_id", "ticket_id", "attempt", "valid", "tag_names"
    )


def first_tag_reply(parsed_tags: DataFrame, max_attempts: int = settings.MAX_ATTEMPTS) -> DataFrame:
    """Per ticket: the tag names of its first valid tagging reply, or status 'failed'."""
    considered = parsed_tags.where(F.col("attempt").between(1, max_attempts))
    first_valid = F.min(F.when(F.col("valid"), F.struct("attempt", "reply_id", "tag_names")))
    return considered.groupBy("ticket_id").agg(first_valid.alias("f")).select(
        "ticket_id",
        F.when(F.col("f").isNotNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.col("f.tag_names").alias("tag_names"),
    )


def split_tag_names(names):
    """Names of a tag_names text: split on ',', trimmed, empties dropped."""
    return F.filter(F.transform(F.split(names, ","), lambda n: trim_ws(n)), lambda n: n != "")


def set_subcategory(first_replies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per ticket: known (in the taxonomy, case-sensitive) and unknown tag names, each
    distinct, sorted and joined by ', '; both '' for a failed ticket.

    Names are exploded to a long table and equi-joined with the taxonomy names, whose
    broadcast is left to adaptive execution's runtime size check.
    """
    known = taxonomy.select(F.col("tag_name").alias("name")).distinct().withColumn("known", F.lit(True))
    names = first_replies.select(
        "ticket_id", "status", F.explode_outer(split_tag_names(F.col("tag_names"))).alias("name")
    )
    marked = names.join(known, "name", "left")

    def joined(flag):
        picked = F.collect_set(F.when(flag & F.col("name").isNotNull(), F.col("name")))
        return F.array_join(F.array_sort(picked), ", ")

    return marked.groupBy("ticket_id", "status").agg(
        joined(F.col("known").isNotNull()).alias("subcategory"),
        joined(F.col("known").isNull()).alias("unknown_tags"),
    )


def unknown_tag_names(subcategories: DataFrame) -> DataFrame:
    ok = subcategories.where((F.col("status") == "ok") & (F.col("unknown_tags") != ""))
    return (
        ok.select("ticket_id", F.explode(F.split("unknown_tags", ", ")).alias("tag_name"))
        .groupBy("tag_name").agg(F.count_distinct("ticket_id").alias("tickets"))
    )


def failed_call_summary(analysis: DataFrame, tagging: DataFrame) -> DataFrame:
    """Calls per (source, attempt, outcome): 'call_error', 'valid' or 'invalid'."""
    outcome = (
        F.when(F.col("reply").isNull(), F.lit("call_error"))
        .when(F.col("valid"), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    a = with_analysis_fields(analysis.select("attempt", "reply")).select(
        F.lit("analysis").alias("source"), "attempt", outcome.alias("outcome"))
    t = with_tag_fields(tagging.select("attempt", "reply")).select(
        F.lit("tagging").alias("source"), "attempt", outcome.alias("outcome"))
    return a.unionByName(t).groupBy("source", "attempt", "outcome").agg(F.count(F.lit(1)).alias("calls"))
