"""Personal data in texts: known forms, and identifiers recognised by what stands before them.

E-mail addresses, IP addresses, payment cards and international phone numbers have forms of their
own. Other identifiers (passport, account or national numbers) have none, but people introduce them
with the same words. Starting from the known forms as seeds, patterns (the two words before an
identifier) and instances (the identifiers) form a graph that is scored in turns: a pattern is as
good as its instances, an instance as good as its best pattern. Only patterns that introduce identifiers
in a fair share of their uses take part. Trusted patterns mark identifiers of unknown form, and these
lead to further patterns in turn, until no more are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.spans import NO_SPANS, find_spans, listed
from ticketlens.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
# A match starts where its run of characters starts, or right after the match before it (\G).
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IP_IN_RANGE = rf"^{_PART}(\.{_PART}){{3}}$"

# An identifier of unknown form: an unbroken string that holds a digit, without marks around it.
CANDIDATE = r"(?<![A-Za-z0-9])[A-Za-z]{0,4}+[0-9][A-Za-z0-9-]*+"
MIN_DIGITS = 5
TURNS = 3
MIN_INSTANCES = 3
MIN_SCORE = 0.7
MIN_SHARE = 0.2  # of a pattern's occurrences that introduce identifiers
LAST_PAIR = r"(\p{L}++[^\p{L}0-9]++\p{L}++)[^\p{L}0-9]*+$"
WORD_PAIRS = r"(?<!\p{L})(?=(\p{L}++[^\p{L}0-9]++\p{L}++))"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _known_forms(text: Column) -> Column:
    """Spans (start, rank, end, kind, value, before) of the known forms, by start."""
    none = F.array().cast(NO_SPANS)
    only = lambda mark, spans: F.when(F.contains(text, F.lit(mark)), spans).otherwise(none)
    spans = lambda pattern: find_spans(text, pattern, before=LAST_PAIR)
    email = only("@", spans(EMAIL))
    ip = only(".", F.filter(spans(IP), lambda s: s["value"].rlike(IP_IN_RANGE)))
    card = F.filter(spans(CARD), lambda s: F.length(_digits(s["value"])).between(12, 19) & F.call_function("luhn_check", _digits(s["value"])))
    phone = only("+", F.filter(spans(PHONE), lambda s: F.length(_digits(s["value"])).between(9, 15)))
    named = lambda kind, rank: lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"), s["before"].alias("before"))
    return F.array_sort(F.concat(*(F.transform(s, named(kind, i)) for i, (kind, s) in enumerate(zip(KINDS, (email, ip, card, phone), strict=True)))))


def _mentions(docs: DataFrame) -> DataFrame:
    """One row per document: its text's known spans, and every identifier with its pattern.

    A pattern is the last two words before an identifier, in lower case, however far before it they stand.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.col("doc_id").cast("long"), F.inline(F.array(F.struct(
        _known_forms(text).alias("known"),
        F.filter(find_spans(text, CANDIDATE, before=LAST_PAIR), lambda s: F.length(_digits(s["value"])) >= MIN_DIGITS).alias("strings")))))
    fresh = F.filter("strings", lambda s: ~F.exists("known", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    mention = lambda s, seed: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(seed).alias("seed"), F.lower(s["before"]).alias("pattern"), s["value"].alias("instance"))
    base = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return read.select("doc_id", base.alias("base"), F.concat(F.transform("known", lambda s: mention(s, True)), F.transform(fresh, lambda s: mention(s, False))).alias("mentions"))


def score_patterns(edges: DataFrame) -> DataFrame:
    """(pattern, score) from distinct edges (pattern, instance, seed, known).

    `known` is how far an instance is trusted beforehand, 0 to 1. Only patterns with enough different
    instances take part, and only with a seed or enough known instances among them.
    """
    firm = edges.groupBy("pattern").agg(F.count("*").alias("instances"), F.max("seed").alias("seeded"), F.count_if(F.col("known") > 0).alias("found")) \
        .where((F.col("instances") >= MIN_INSTANCES) & (F.col("seeded") | (F.col("found") >= MIN_INSTANCES))).select("pattern")
    edges = cut_lineage(edges.join(firm, "pattern"), "patterns").withColumn("trust", F.col("known"))
    for turn in range(TURNS):
        patterns = edges.groupBy("pattern").agg(F.avg("trust").alias("score"))
        if turn == TURNS - 1:
            return patterns
        instances = edges.select("pattern", "instance").join(patterns, "pattern").groupBy("instance").agg(F.max("score").alias("best"))
        edges = cut_lineage(edges.drop("trust").join(instances, "instance").withColumn("trust", F.greatest("known", "best")).drop("best"), "patterns")


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """(pattern, score) of the patterns good enough to mark identifiers, from distinct edges (pattern, instance, seed).

    What trusted patterns introduce is known when patterns are scored again, until no more are found.
    """
    scored, n = edges.withColumn("known", F.col("seed").cast("double")), 0
    while True:
        trusted = cut_lineage(score_patterns(scored).where(F.col("score") >= MIN_SCORE), "patterns")
        found = trusted.count()
        if found <= n:
            return trusted
        n = found
        best = edges.join(trusted, "pattern").groupBy("instance").agg(F.max("score").alias("best"))
        scored = cut_lineage(edges.join(best, "instance", "left").withColumn(
            "known", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))).drop("best"), "patterns")


def _precise(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """The patterns with enough different instances that introduce identifiers in enough of their uses."""
    frequent = cut_lineage(edges.groupBy("pattern").agg(F.count("*").alias("instances"), F.sum("times").alias("introduces")).where(F.col("instances") >= MIN_INSTANCES), "patterns")
    pairs = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col("text").cast("string")), F.lit(WORD_PAIRS), F.lit(1))).alias("pattern"))
    uses = pairs.groupBy(F.xxhash64("pattern").alias("pair")).agg(F.count("*").alias("uses"))  # hashes are shorter than the words
    frequent = frequent.withColumn("pair", F.xxhash64("pattern"))
    return frequent.join(uses, "pair").where(F.col("introduces") >= MIN_SHARE * F.col("uses")).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: spans of the known forms (`base`) and those found by context (`context`).

    Spans are (start, rank, end, kind) in code points, by start. A null text has no spans. `doc_id` must
    be unique where set; rows without one keep their known spans only. Other columns are ignored.
    """
    found = cut_lineage(_mentions(docs), "mentions")
    mentions = found.select("doc_id", F.inline("mentions")).where("pattern <> ''")
    edges = cut_lineage(mentions.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"), F.count("*").alias("times")), "patterns")
    trusted = trusted_patterns(cut_lineage(edges.join(_precise(docs, edges), "pattern", "left_semi").drop("times"), "patterns"))
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", F.lit("context").alias("kind"))
    more = mentions.where("not seed").join(trusted, "pattern", "left_semi").groupBy("doc_id").agg(F.array_sort(F.collect_list(span)).alias("context"))
    return found.select("doc_id", "base").join(more, "doc_id", "left").select("doc_id", "base", F.coalesce("context", F.filter("base", lambda s: F.lit(False))).alias("context"))


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Counts by kind, a hash of the known forms' spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                                           listed(F.array_sort(F.concat("base", "context"))).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with every span replaced by its kind in angle brackets, and `n_chars` brought up to date.

    Where spans overlap, the one that starts first stands for both.
    """
    spans = find_personal_data(docs).select(F.col("doc_id").alias("_of"), F.array_sort(F.concat("base", "context")).alias("_spans")).where("size(_spans) > 0")
    met = docs.join(spans, F.col("doc_id") == F.col("_of"), "left")
    text = F.col("text")

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.when(fresh, F.concat(state["pieces"], F.array(piece))).otherwise(state["pieces"]).alias("pieces"), F.greatest(s["end"], state["at"]).alias("at"))

    start = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(0).alias("at"))
    masked = F.aggregate("_spans", start, step, lambda s: F.concat(F.array_join(s["pieces"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    out = met.withColumn("text", F.when(F.col("_spans").isNotNull(), masked).otherwise(text)).select(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
