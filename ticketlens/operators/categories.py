"""Issue categories, learnt from the issues that logged analyses have already placed.

A naive Bayes classifier over the words of an issue. Training is one aggregation to a row for each word,
and classifying one equi-join with those rows, so neither a vocabulary nor a model passes through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The parts of the platform an issue can belong to, and the rest.
CATEGORIES = ("Platform Functionality", "Payments & Funds", "KYC & Verification", "API & Integrations", "Other")
UNKNOWN = "Other"

WORD_BREAK = r"[^\p{L}\p{N}%]+"
ANY = ""  # stands in every issue, and so carries how frequent the categories are


def words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), WORD_BREAK), lambda w: w != ""))


def _with_words(rows: DataFrame, text: Column) -> DataFrame:
    return rows.withColumn("word", F.explode(F.array_append(words(F.coalesce(text, F.lit(""))), F.lit(ANY))))


def train_categories(issues: DataFrame, text: Column) -> DataFrame:
    """(word, weights): the logarithm of how likely issues of each category hold the word, in the order of CATEGORIES.

    `issues` has a `category`; rows of any other category teach nothing.
    """
    counts = _with_words(issues.select("category", text.alias("t")), F.col("t")).where(F.col("category").isin(*CATEGORIES)) \
        .groupBy("word").agg(F.array(*(F.count_if(F.col("category") == c) for c in CATEGORIES)).alias("n"))
    totals = counts.where(F.col("word") == ANY).agg(F.first("n")).scalar()
    share = F.zip_with("n", "totals", lambda n, total: F.when(F.col("word") == ANY, F.ln(n + 1)).otherwise(F.ln((n + 1) / (total + 2))))
    return counts.withColumn("totals", totals).select("word", share.alias("weights"))


def classify(issues: DataFrame, keys: list[str], text: Column, model: DataFrame) -> DataFrame:
    """`issues` with a `category`: the most likely one for its text, the first of equals, or 'Other' without a model."""
    sums = [F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(len(CATEGORIES))]
    scored = _with_words(issues.select(*keys, text.alias("t")), F.col("t")).join(model, "word").groupBy(*keys).agg(*sums)
    best = F.greatest(*(F.col(f"s{i}") for i in range(len(CATEGORIES))))
    name = reduce(lambda rest, i: F.when(F.col(f"s{i}") == best, F.lit(CATEGORIES[i])).otherwise(rest), reversed(range(len(CATEGORIES))), F.lit(UNKNOWN))
    return issues.join(scored.select(*keys, name.alias("category")), keys, "left").withColumn("category", F.coalesce("category", F.lit(UNKNOWN)))


def issue_text() -> Column:
    """The text of a logged issue that its category can be told from."""
    return F.concat_ws(" ", "subcategory", "user_intent_failed", "system_message", "affected_component", "description")


def category_accuracy(issues: DataFrame, folds: int = 5) -> DataFrame:
    """Per logged category, how many issues of held-out tickets get it, next to always naming the most frequent one.

    One ticket in `folds` is held out, chosen by a hash of its id.
    """
    held = F.pmod(F.xxhash64("ticket_id"), F.lit(folds)) == 0
    placed = issues.where(F.col("category").isin(*CATEGORIES)).withColumn("_text", issue_text())
    training = placed.where(~held)
    asked = placed.where(held).select("ticket_id", "position", F.col("category").alias("logged"), "_text")
    frequent = training.groupBy("category").count().agg(F.max_by("category", F.struct("count", "category"))).scalar()
    return classify(asked, ["ticket_id", "position"], F.col("_text"), train_categories(training, F.col("_text"))).groupBy(F.col("logged").alias("category")).agg(
        F.count("*").alias("issues"), F.count_if(F.col("category") == F.col("logged")).alias("right"), F.count_if(F.col("logged") == frequent).alias("right_by_frequency"))
