"""Phrases that name faults, mined from what merchants write.

A phrase is a run of two or three words that stand together in far more tickets than chance would have
them, and at least one of which is typical of the discovery tags in the logged analyses. So messages
that the standard tags lack are found, while greetings are not. Words with digits take part only as
error codes, which keeps out dates, amounts, order numbers and other ids; names meet too rarely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

# A word, or an error code; then what may stand between two words of a phrase.
WORD = r"(?:\p{L}[\p{L}']++|[1-5][0-9]{2}|2fa)(?![\p{L}\p{N}'])"
GAP = r"[^\p{L}\p{N}'.,;:!?()\"\n]++"
LENGTHS = (2, 3)
MIN_TICKETS = 5
MIN_ASSOCIATION = 0.3  # normalised pointwise mutual information: 0 by chance, 1 if the words never part
MIN_TYPICAL = 2.0  # times as frequent among the words of discovery tags as among those of merchants
COMMON = 0.1  # share of tickets from which on a word that is not typical may not begin or end a phrase


def _runs(text: Column, length: int) -> Column:
    """All runs of `length` words that no punctuation divides, each once, in lower case."""
    run = rf"(?<![\p{{L}}\p{{N}}'])(?=({WORD}(?:{GAP}{WORD}){{{length - 1}}}))"
    return F.array_distinct(F.transform(F.regexp_extract_all(F.lower(text), F.lit(run), F.lit(1)), lambda r: F.regexp_replace(r, GAP, " ")))


def fault_phrases(texts: DataFrame, tags: DataFrame) -> DataFrame:
    """(ticket_id, phrase) for every mined phrase in `texts` (ticket_id, text), given discovery `tags` (tag).

    Everything is counted by distinct ticket, so a text repeated within one adds nothing.
    """
    found = F.map_from_arrays(F.array(*map(F.lit, (1, *LENGTHS))), F.array(*(_runs(F.col("text"), n) for n in (1, *LENGTHS))))
    runs = texts.select("ticket_id", F.explode(found).alias("size", "all")).select("ticket_id", "size", F.explode("all").alias("run"))
    runs = cut_lineage(runs.distinct(), "word-runs")
    tickets = runs.agg(F.count_distinct("ticket_id")).scalar()
    single = runs.where("size = 1").groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
    asked = cut_lineage(tags.select(F.explode(_runs(F.col("tag"), 1)).alias("word")).groupBy("word").agg(F.count("*").alias("asked")), "tag-words")
    of_tags, of_texts = asked.agg(F.sum("asked")).scalar(), runs.where("size = 1").agg(F.count("*")).scalar()
    words = cut_lineage(single.join(asked, "word", "left").select(
        "word", (F.col("n") / tickets).alias("share"), (F.coalesce("asked", F.lit(0)) / of_tags >= MIN_TYPICAL * F.col("n") / of_texts).alias("typical")), "words")

    counted = runs.where("size > 1").groupBy("run", "size").agg(F.count("*").alias("tickets")).where(F.col("tickets") >= MIN_TICKETS)
    places = counted.select("run", "size", "tickets", F.posexplode(F.split("run", " ")).alias("at", "word")).join(words, "word")
    weak_end = ~F.col("typical") & (F.col("share") >= COMMON) & ((F.col("at") == 0) | (F.col("at") == F.col("size") - 1))
    judged = places.groupBy("run", "size", "tickets").agg(F.sum(F.ln("share")).alias("apart"), F.max("typical").alias("typical"), F.max(weak_end).alias("weak"))
    together = F.ln(F.col("tickets") / F.col("total"))
    associated = (together - F.col("apart")) >= MIN_ASSOCIATION * -together * (F.col("size") - 1)
    good = judged.where(F.col("typical") & ~F.col("weak")).withColumn("total", tickets).where(associated)
    return runs.join(good.select("run"), "run").select("ticket_id", F.col("run").alias("phrase"))
