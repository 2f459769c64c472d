"""Deterministic offline stand-in for the model analysis, built from rule tables.

It reads transcripts and produces the same reply structure a model gives (summary,
discovery tags, unresolved technical issues), so everything downstream runs unchanged
without network access.  It cannot translate or judge like a model; it finds what the
rules describe:

* summary: the first one or two sentences of the merchant's first message;
* discovery tags: taxonomy example phrases found in merchant messages (word n-grams
  equi-joined with the normalized phrases, the n-gram length bounded by the longest
  phrase, computed as a scalar subquery) and error codes such as 'error 502';
* issues: one per standard tag found, with fields and sentence, and a category learnt from
  the logged analyses;
* what agents say: each reported fix, advice and cause belongs to the one issue it speaks of,
  by the words it shares with the issue's standard tag, where words of few tags count more;
* unresolved: an issue is dropped when a fix is reported for it, and the four ignored topics
  are dropped unless a system fault is mentioned.

Everything is built-in expressions and equi-joins: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_phrase
from ..session import cut_lineage
from .categories import WORD_BREAK, classify, words

# Topics left out unless a system fault caused them, and the words that signal a fault.
IGNORED_TOPICS = [
    "pending verification", "verification pending", "order suspended", "suspended order",
    "customer has not sent", "missing customer document", "bank withdrawal late", "withdrawal is late",
]
FAULT_WORDS = ["error", "bug", "fault", "outage", "timeout", "crash", "failed"]

# Agent phrasing that reports a problem as fixed.
RESOLUTION_PHRASES = ["deployed a fix", "has been fixed", "is fixed", "resolved", "works now", "was released",
                      "payout was released"]

# Agent phrasing that tells the merchant what to do.
ADVICE_PHRASES = ["you can", "you should", "you need to", "make sure", "try", "please (?:use|check|update|resubmit|"
                  "upload|add|set|enable|contact|clear|verify)"]

CAUSE = r"(?i)(?<!\p{L})((?:because|due to|caused by)(?!\p{L})[^.!?]*)"

NEGATION = r"(?i)(?<!\p{L})(not|never|cannot|until|once|when|if)(?!\p{L})|n't(?!\p{L})"

ERROR_CODE = r"(?i)\b(?:error|http|status|code)\s*[:#]?\s*[0-9]{3}\b"
SENTENCE_END = r"(?<=[.!?])\s+"
QUOTED = r"\"([^\"]{3,})\""
COMPONENTS = ["callback", "webhook", "plugin", "checkout", "dashboard", "api", "payout", "invoice", "refund",
              "2fa", "login", "export", "sandbox", "settlement"]

MIN_TERM = 3  # letters of a word that can tell what a sentence speaks of


def _any_of(col, words):
    """True when `col` holds one of the words, whole or in the plural."""
    either = "|".join(w.replace(" ", r"\s+") for w in words)
    return col.rlike(rf"(?i)(?<![\p{{L}}\p{{N}}])({either})(?:e?s)?(?![\p{{L}}\p{{N}}])")


def _reports_fix(text):
    """True when a sentence says that the problem is fixed, in whole words and not negated."""
    phrases = "|".join(w.replace(" ", r"\s+") for w in RESOLUTION_PHRASES)
    said = rf"(?i)(?<!\p{{L}})({phrases})(?!\p{{L}})"
    return F.exists(F.split(text, SENTENCE_END), lambda s: s.rlike(said) & ~s.rlike(NEGATION))


def messages(transcripts: DataFrame) -> DataFrame:
    """(ticket_id, pos, speaker, text) of each transcript message."""
    parts = transcripts.select("ticket_id", F.posexplode(F.split("cleaned_conversation", "\n\n")).alias("pos", "m"))
    return parts.where(F.col("m") != "").select(
        "ticket_id", "pos",
        F.substring_index("m", ":\n", 1).alias("speaker"),
        F.substring(F.col("m"), F.instr(F.col("m"), ":\n") + 2, 1 << 30).alias("text"),
    )


def sentences(msgs: DataFrame) -> DataFrame:
    return msgs.select("ticket_id", "pos", "speaker",
                       F.posexplode(F.split("text", SENTENCE_END)).alias("spos", "sentence")).where(
        F.col("sentence") != "")


def summaries(msgs: DataFrame) -> DataFrame:
    """First one or two sentences of the first merchant message (first message if none)."""
    first = msgs.groupBy("ticket_id").agg(
        F.min(F.struct((F.col("speaker") != "Merchant").alias("not_merchant"), "pos", "text")).alias("f"))
    parts = F.split(F.col("f.text"), SENTENCE_END)
    return first.select("ticket_id", F.array_join(F.slice(parts, 1, 2), " ").alias("summary"))


def phrase_hits(sent: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(ticket_id, pos, spos, sentence, phrase, tag_name) for every taxonomy phrase found
    as a run of words in a merchant sentence.

    Each word position is equi-joined with the phrases that start with that word, and a
    candidate is kept when the words from that position spell the whole phrase.  Only
    positions holding a phrase's first word are ever compared, so the work grows with
    the text, not with text times phrase length.
    """
    phrases = taxonomy.select("tag_name", F.explode("raw_tags").alias("p")).select(
        "tag_name", F.array_join(F.split(normalize_phrase(F.col("p")), WORD_BREAK), " ").alias("phrase")
    ).where(F.col("phrase") != "").distinct().select(
        "tag_name", "phrase", F.split("phrase", " ").alias("pw"))
    starts = phrases.select("tag_name", "phrase", F.col("pw")[0].alias("word"), F.size("pw").alias("n"))
    words = F.filter(F.split(F.lower(F.col("sentence")), WORD_BREAK), lambda w: w != "")
    merchant = sent.where(F.col("speaker") == "Merchant").withColumn("w", words)
    positions = merchant.select("ticket_id", "pos", "spos", "sentence", "w",
                                F.posexplode("w").alias("i", "word"))
    found = positions.join(starts, "word", "inner").where(
        F.array_join(F.slice("w", F.col("i") + 1, F.col("n")), " ") == F.col("phrase"))
    return found.select("ticket_id", "pos", "spos", "sentence", "phrase", "tag_name").dropDuplicates(
        ["ticket_id", "pos", "spos", "phrase", "tag_name"])


def error_code_tags(sent: DataFrame) -> DataFrame:
    return sent.where(F.col("speaker") == "Merchant").select(
        "ticket_id", "pos", F.explode(F.regexp_extract_all("sentence", F.lit(ERROR_CODE), 0)).alias("tag")
    ).select("ticket_id", "pos", F.lower(F.regexp_replace("tag", r"\s+", " ")).alias("tag"))


def candidate_issues(transcripts: DataFrame, taxonomy: DataFrame, categories: DataFrame) -> DataFrame:
    """One issue per (ticket, standard tag) found, from its first sentence that names it.

    `categories` is the model of `categories.train_categories`.
    """
    sent = sentences(messages(transcripts))
    hits = phrase_hits(sent, taxonomy)
    first = hits.groupBy("ticket_id", "tag_name").agg(F.min(F.struct("pos", "spos", "sentence", "phrase")).alias("h"))
    s = F.col("h.sentence")
    found = first.select(
        "ticket_id", "tag_name", F.col("h.pos").alias("pos"),
        s.alias("user_intent_failed"),
        F.coalesce(F.regexp_extract(s, ERROR_CODE, 0), F.lit("")).alias("error_code"),
        F.regexp_extract(s, QUOTED, 1).alias("system_message"),
        F.coalesce(*[F.when(_any_of(s, [c]), c) for c in COMPONENTS], F.lit("")).alias("affected_component"),
        F.concat(F.col("tag_name"), F.lit(": "), s).alias("description"),
    )
    return classify(found, ["ticket_id", "tag_name"], F.col("description"), categories)


def tag_terms(taxonomy: DataFrame) -> DataFrame:
    """(tag_name, terms): the words of each standard tag and its phrases with their weights, higher for words of few tags."""
    said = taxonomy.select("tag_name", F.explode(words(F.concat_ws(" ", "tag_name", F.array_join("raw_tags", " ")))).alias("word")).where(F.length("word") >= MIN_TERM).distinct()
    tags = taxonomy.agg(F.count_distinct("tag_name")).scalar()
    weights = said.groupBy("word").agg(F.ln(1 + tags / F.count("*")).alias("weight"))
    return said.join(weights, "word").groupBy("tag_name").agg(F.collect_list(F.struct("word", "weight")).alias("terms"))


def agent_statements(issues: DataFrame, transcripts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Fixes, advice and causes that agents state, each with the one issue it speaks of.

    Columns: ticket_id, tag_name, pos, spos, sentence, fixes, helps and cause.  A sentence speaks of the
    earlier issue whose tag's terms it shares most; without any shared term, of the issue raised last
    before it.
    """
    said = sentences(messages(transcripts)).where(F.col("speaker") == "Agent")
    fixes = _reports_fix(F.col("sentence"))
    stated = said.select("ticket_id", "pos", "spos", "sentence", fixes.alias("fixes"), (fixes | _any_of(F.col("sentence"), ADVICE_PHRASES)).alias("helps"),
                         F.regexp_extract("sentence", CAUSE, 1).alias("cause"), words(F.col("sentence")).alias("spoken")).where(F.col("helps") | (F.col("cause") != ""))
    raised = issues.select("ticket_id", "tag_name", F.col("pos").alias("raised")).join(tag_terms(taxonomy), "tag_name", "left")
    shared = F.aggregate(F.filter("terms", lambda t: F.array_contains("spoken", t["word"])), F.lit(0.0), lambda total, t: total + t["weight"])
    pairs = stated.join(raised, "ticket_id").where("raised < pos").withColumn("shared", F.coalesce(shared, F.lit(0.0)))
    return cut_lineage(pairs.groupBy("ticket_id", "pos", "spos").agg(
        F.max_by("tag_name", F.struct("shared", "raised", "tag_name")).alias("tag_name"), *(F.first(c).alias(c) for c in ("sentence", "fixes", "helps", "cause"))), "statements")


def unresolved_issues(issues: DataFrame, statements: DataFrame) -> DataFrame:
    """Drops issues that an agent reports as fixed, and ignored topics without a fault."""
    fixed = statements.where("fixes").select("ticket_id", "tag_name").distinct()
    text = F.col("user_intent_failed")
    ignored = _any_of(text, IGNORED_TOPICS) & ~_any_of(text, FAULT_WORDS)
    return issues.where(~ignored).join(fixed, ["ticket_id", "tag_name"], "left_anti")


def with_resolution(issues: DataFrame, statements: DataFrame) -> DataFrame:
    """Adds the latest fix or advice for each issue as resolution and the latest cause stated for it
    as root cause, each '' when no agent speaks of the issue."""
    at = F.struct("pos", "spos")
    advice = statements.groupBy("ticket_id", "tag_name").agg(
        F.max_by("sentence", F.when(F.col("helps"), at)).alias("resolution"),
        F.max_by("cause", F.when(F.col("cause") != "", at)).alias("root_cause_hypothesis"),
    )
    return issues.join(advice, ["ticket_id", "tag_name"], "left").na.fill("", ["resolution", "root_cause_hypothesis"])


def rule_replies(transcripts: DataFrame, taxonomy: DataFrame, categories: DataFrame) -> DataFrame:
    """(ticket_id, reply): a JSON reply in the model's structure for every transcript.

    The transcripts feed five branches (summary, tags, issues, fixes, advice), so they
    are stored once first instead of being rebuilt from the export in each branch.
    """
    per_ticket = cut_lineage(transcripts.select("ticket_id", "cleaned_conversation"), "rule-transcripts")
    msgs = messages(per_ticket)
    sent = sentences(msgs)
    tags = phrase_hits(sent, taxonomy).select("ticket_id", "pos", F.col("phrase").alias("tag")).unionByName(
        error_code_tags(sent))
    tag_lists = tags.groupBy("ticket_id").agg(
        F.transform(F.array_sort(F.collect_set(F.struct("pos", "tag"))), lambda t: t["tag"]).alias("tags"))
    found = cut_lineage(candidate_issues(per_ticket, taxonomy, categories), "rule-issues")
    statements = agent_statements(found, per_ticket, taxonomy)
    issues = with_resolution(unresolved_issues(found, statements), statements)
    fields = ["category", "user_intent_failed", "error_code", "system_message", "affected_component",
              "description", "resolution", "root_cause_hypothesis"]
    issue_lists = issues.groupBy("ticket_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "tag_name", *fields))),
                    lambda i: F.struct(*[i[f].alias(f) for f in fields])).alias("technical_issues"))
    empty_tags = F.array().cast("array<string>")
    reply = F.struct(
        F.coalesce(F.col("summary"), F.lit("")).alias("summary"),
        F.array_distinct(F.coalesce(F.col("tags"), empty_tags)).alias("raw_discovery_tags"),
        F.coalesce(F.col("technical_issues"), F.array().cast(
            "array<struct<" + ",".join(f"{f}:string" for f in fields) + ">>")).alias("technical_issues"),
    )
    return (
        per_ticket.select("ticket_id")
        .join(summaries(msgs), "ticket_id", "left")
        .join(tag_lists, "ticket_id", "left")
        .join(issue_lists, "ticket_id", "left")
        .select("ticket_id", F.to_json(reply).alias("reply"))
    )
