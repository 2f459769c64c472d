"""Jobs of the model stage: requests, the pluggable analysis and tagging backends, and the
rule-based offline backend with its individual outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import categories as ct
from ..operators import enrich as en
from ..operators import phrases as ph
from ..operators import replies as rp
from ..operators import report as rr
from ..operators import rules as ru
from ..operators import taxonomy as tx
from ..session import cut_lineage
from .workload import Workload


def pending_transcripts(w: Workload) -> DataFrame:
    """One transcript per routed ticket not yet in the earlier report."""
    return rr.without_processed(w.ticket_transcripts, w.processed)


def analysis_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The issue-extraction request for each pending ticket."""
    return en.analysis_prompts(pending_transcripts(Workload(spark, base_dir)))


def rule_based_ticket_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offline analysis of every routed ticket: a reply in the model's JSON structure."""
    w = Workload(spark, base_dir)
    return ru.rule_replies(w.ticket_transcripts, w.t.taxonomy, w.categories)


def analysis_reply_log(w: Workload, model_fn=None, concurrency: int | None = None) -> DataFrame:
    """Reply log for the pending tickets: from `model_fn` through the batch-inference job,
    or, without a model, one attempt per ticket from the rule backend."""
    pending = pending_transcripts(w)
    if model_fn is None:
        replies = ru.rule_replies(pending, w.t.taxonomy, w.categories)
        log = replies.select("ticket_id", F.lit(1).alias("attempt"), "reply", F.lit(None).cast("string").alias("call_error"))
    else:
        log = en.call_model(en.analysis_prompts(pending), model_fn, en.analysis_reply_is_valid,
                            w.max_attempts, concurrency)
    return en.as_reply_log(log)


def analyze_tickets(spark: SparkSession, base_dir: str, model_fn=None, concurrency: int | None = None) -> DataFrame:
    """Structured analysis of each pending ticket: outcome, summary, tags and issue count.

    Pass `model_fn` (prompts -> replies) to use a language model; without one the rule
    backend answers.  Production runs write the reply log before parsing it.
    """
    w = Workload(spark, base_dir)
    parsed = rp.parse_analyses(cut_lineage(analysis_reply_log(w, model_fn, concurrency), "replies"))  # asks once
    outcomes = rp.attempt_outcomes(parsed, w.max_attempts)
    chosen = rp.chosen_analyses(parsed, w.max_attempts).select("ticket_id", "summary", "tags", "issue_count")
    return outcomes.join(chosen, "ticket_id", "left").select(
        "ticket_id", "status", "attempts", "summary",
        F.array_join("tags", ",").alias("raw_discovery_tags"), "issue_count", "last_error")


def _rule_parts(spark, base_dir):
    """The workload and its per-ticket transcripts, stored once for the rule stages."""
    w = Workload(spark, base_dir)
    return w, cut_lineage(w.ticket_transcripts.select("ticket_id", "cleaned_conversation"), "rule-transcripts")


def _model_analyses(w: Workload, transcripts: DataFrame, model_fn, concurrency: int | None) -> DataFrame:
    """The first valid analysis that `model_fn` gives for each ticket; its replies are stored first."""
    log = en.call_model(en.analysis_prompts(transcripts), model_fn, en.analysis_reply_is_valid, w.max_attempts, concurrency)
    return rp.chosen_analyses(rp.parse_analyses(cut_lineage(en.as_reply_log(log), "replies")), w.max_attempts)


def summarize_tickets(spark: SparkSession, base_dir: str, model_fn=None, concurrency: int | None = None) -> DataFrame:
    """One or two sentence summary of each routed ticket, '' when there is none.

    A language model passed as `model_fn` (prompts -> replies) summarizes in English; without one the
    rule backend takes the merchant's own first sentences.
    """
    w, transcripts = _rule_parts(spark, base_dir)
    if model_fn is not None:
        found = _model_analyses(w, transcripts, model_fn, concurrency).select("ticket_id", "summary")
        return transcripts.select("ticket_id").join(found, "ticket_id", "left").select(
            "ticket_id", F.coalesce("summary", F.lit("")).alias("summary"))
    return transcripts.select("ticket_id").join(ru.summaries(ru.messages(transcripts)), "ticket_id", "left").select(
        "ticket_id", F.coalesce("summary", F.lit("")).alias("summary"))


def extract_diagnostic_tags(spark: SparkSession, base_dir: str, model_fn=None, concurrency: int | None = None) -> DataFrame:
    """Error codes and phrases that name faults in each routed ticket, by `model_fn` or else by the rule backend.

    The rule backend finds the taxonomy's phrases and those mined from all merchants' messages.
    """
    w, transcripts = _rule_parts(spark, base_dir)
    if model_fn is not None:
        found = _model_analyses(w, transcripts, model_fn, concurrency).select("ticket_id", "tags")
        return transcripts.select("ticket_id").join(found, "ticket_id", "left").select(
            "ticket_id", F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))
    replies = ru.rule_replies(transcripts, w.t.taxonomy, w.categories)
    known = replies.select("ticket_id", F.from_json("reply", "raw_discovery_tags array<string>")["raw_discovery_tags"].alias("known"))
    said = ru.messages(transcripts).where(F.col("speaker") == "Merchant").select("ticket_id", "text")
    mined = ph.fault_phrases(said, w.chosen.select(F.explode("tags").alias("tag"))).groupBy("ticket_id").agg(F.array_sort(F.collect_set("phrase")).alias("mined"))
    tags = known.join(mined, "ticket_id", "left").select(
        "ticket_id", F.array_union("known", F.coalesce("mined", F.array().cast("array<string>"))).alias("tags"))
    within = lambda tag: F.exists("tags", lambda other: (other != tag) & F.contains(other, tag))
    return tags.select("ticket_id", F.filter("tags", lambda tag: ~within(tag)).alias("tags"))


def _rule_issues(spark, base_dir):
    """The issues found in all transcripts, stored once, and what agents say about them."""
    w, transcripts = _rule_parts(spark, base_dir)
    issues = cut_lineage(ru.candidate_issues(transcripts, w.t.taxonomy, w.categories), "rule-issues")
    return issues, ru.agent_statements(issues, transcripts, w.t.taxonomy)


def keep_unresolved_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues found in each ticket that no agent reports as fixed; a fix closes the issue it speaks of (rule backend)."""
    return ru.unresolved_issues(*_rule_issues(spark, base_dir)).select("ticket_id", "tag_name", "category", "description")


def classify_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category of each found issue, by a classifier trained on the logged analyses."""
    w, transcripts = _rule_parts(spark, base_dir)
    return ru.candidate_issues(transcripts, w.t.taxonomy, w.categories).select("ticket_id", "tag_name", "category")


def issue_category_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logged category, how many issues of held-out tickets the classifier places right."""
    return ct.category_accuracy(Workload(spark, base_dir).issue_rows)


def extract_issue_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed intent, error code, message, component, description, resolution and cause of
    each unresolved issue, '' when unknown (rule backend)."""
    issues, statements = _rule_issues(spark, base_dir)
    return ru.with_resolution(ru.unresolved_issues(issues, statements), statements).select(
        "ticket_id", "tag_name", "user_intent_failed", "error_code", "system_message",
        "affected_component", "description", "resolution", "root_cause_hypothesis")


def standardize_tags(spark: SparkSession, base_dir: str, model_fn=None, concurrency: int | None = None) -> DataFrame:
    """Standard tags for each distinct (summary, discovery tags) of the tagged issue rows.

    With `model_fn` the tagging requests go through the batch-inference job, one call
    per distinct input; without one the phrase-matching backend answers, which forgives a slip of the pen.
    """
    w = Workload(spark, base_dir)
    requests = tx.tagging_prompts(w.tagged, w.t.taxonomy).withColumn(
        "ticket_id", F.xxhash64("summary", "raw_discovery_tags"))
    if model_fn is None:
        # The tags as the analyses list them: the joined text cannot tell a comma within a tag.
        listed = w.chosen.select(F.xxhash64("summary", F.array_join("tags", ",")).alias("ticket_id"), "tags")
        chosen = listed.join(requests, "ticket_id", "left_semi").groupBy("ticket_id").agg(
            F.flatten(F.collect_set("tags")).alias("tags"))
        matched = tx.standardize_tags_by_similar_phrases(chosen, w.t.taxonomy)
        return requests.join(matched, "ticket_id", "left").select(
            "summary", "raw_discovery_tags", F.lit("ok").alias("status"),
            F.coalesce("subcategory", F.lit("")).alias("subcategory"))
    log = cut_lineage(en.as_reply_log(en.call_model(
        requests, model_fn, en.tagging_reply_is_valid, w.max_attempts, concurrency)), "replies")
    first = rp.first_tag_reply(rp.parse_tag_names(log), w.max_attempts)
    named = rp.set_subcategory(first, w.t.taxonomy)
    return requests.join(named, "ticket_id", "left").select(
        "summary", "raw_discovery_tags", F.coalesce("status", F.lit("failed")).alias("status"),
        F.coalesce("subcategory", F.lit("")).alias("subcategory"))


def run_analysis(spark: SparkSession, base_dir: str, out_dir: str, model_fn=None,
                 concurrency: int | None = None) -> dict:
    """Analyse the pending tickets and store every reply before anything parses it.

    The reply log of this run is written as one committed run folder of
    `out_dir/replies/`; the outcomes and the flattened issue rows are then computed from
    the stored log, so a recomputed partition never repeats a paid model call and all
    rows of a ticket come from the same stored reply.  Tickets already answered in an
    earlier run are not asked again.
    """
    from ..sources import sinks

    w = Workload(spark, base_dir)
    log_schema = "reply_id bigint, ticket_id bigint, attempt int, replied_at timestamp, reply string, call_error string"
    earlier = sinks.read_runs(spark, f"{out_dir}/replies", log_schema)
    answered = rp.attempt_outcomes(rp.parse_analyses(earlier), w.max_attempts).where(F.col("status") == "ok")
    w.__dict__["processed"] = w.processed.unionByName(answered.select("ticket_id")).distinct()
    run_id = sinks.append_run(analysis_reply_log(w, model_fn, concurrency), f"{out_dir}/replies")
    stored = sinks.read_runs(spark, f"{out_dir}/replies", log_schema)
    parsed = rp.parse_analyses(stored)
    outcomes = rp.attempt_outcomes(parsed, w.max_attempts)
    sinks.write_table(outcomes, f"{out_dir}/outcomes")
    sinks.write_table(rp.explode_issues(rp.chosen_analyses(parsed, w.max_attempts)), f"{out_dir}/issue_rows")
    written = spark.read.parquet(f"{out_dir}/outcomes")
    return {
        "replies_stored": spark.read.parquet(f"{out_dir}/replies/run_id={run_id}").count(),
        "outcomes": {r["status"]: r["count"] for r in written.groupBy("status").count().collect()},
    }


def _standard_tag_rows(chosen: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(ticket_id, tag_name) of the standard tags the phrase tagger gives each analysis."""
    tagged = tx.standardize_tags_by_phrases(chosen, taxonomy)
    return tagged.select("ticket_id", F.explode(F.filter(F.split("subcategory", ", "), lambda n: n != "")).alias(
        "tag_name"))


def rule_tag_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the offline rule backend reproduces the logged model analyses, per tag.

    Over tickets that have both a transcript and a successful logged analysis, both
    analyses are mapped to standard tags by the phrase tagger; per tag, `agree` counts
    tickets where both give it, `rule_only` and `model_only` where one does, with the
    rule backend's precision and recall against the model (NULL when undefined).
    """
    w = Workload(spark, base_dir)
    transcripts = cut_lineage(w.ticket_transcripts.select("ticket_id", "cleaned_conversation"), "rule-transcripts")
    rule_log = ru.rule_replies(transcripts, w.t.taxonomy, w.categories).select(
        F.col("ticket_id").alias("reply_id"), "ticket_id", F.lit(1).alias("attempt"),
        F.lit(None).cast("string").alias("call_error"), "reply")
    rule_parsed = rp.parse_analyses(rule_log)
    both = w.chosen.select("ticket_id").join(rule_parsed.select("ticket_id"), "ticket_id", "inner")
    rule_tags = _standard_tag_rows(rule_parsed.join(both, "ticket_id", "left_semi"), w.t.taxonomy).withColumn(
        "by_rule", F.lit(True))
    model_tags = _standard_tag_rows(w.chosen.join(both, "ticket_id", "left_semi"), w.t.taxonomy).withColumn(
        "by_model", F.lit(True))
    pairs = rule_tags.join(model_tags, ["ticket_id", "tag_name"], "full_outer")
    counts = pairs.groupBy("tag_name").agg(
        F.count_if(F.col("by_rule") & F.col("by_model")).alias("agree"),
        F.count_if(F.col("by_rule") & F.col("by_model").isNull()).alias("rule_only"),
        F.count_if(F.col("by_model") & F.col("by_rule").isNull()).alias("model_only"),
    )
    return counts.select(
        "tag_name", "agree", "rule_only", "model_only",
        F.try_divide(F.col("agree"), F.col("agree") + F.col("rule_only")).cast("double").alias("precision"),
        F.try_divide(F.col("agree"), F.col("agree") + F.col("model_only")).cast("double").alias("recall"),
    )
