"""The standard tag list: flattening, phrase conflicts, the phrase-matching tagger and
the tagging requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_phrase
from ..session import cut_lineage


def scan_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """One row per example phrase with its 0-based position; repeats stay."""
    return taxonomy.select("tag_name", F.posexplode("raw_tags").alias("pos", "phrase")).select(
        "tag_name", F.col("pos").cast("int").alias("pos"), "phrase"
    )


def taxonomy_phrase_conflicts(taxonomy: DataFrame) -> DataFrame:
    """Normalized phrases occurring more than once across the taxonomy."""
    phrases = scan_taxonomy(taxonomy).select("tag_name", normalize_phrase(F.col("phrase")).alias("phrase"))
    return (
        phrases.groupBy("phrase")
        .agg(F.count_distinct("tag_name").alias("tags"), F.count(F.lit(1)).alias("occurrences"),
             F.array_sort(F.collect_set("tag_name")).alias("tag_names"))
        .where(F.col("occurrences") > 1)
    )


def standardize_tags_by_phrases(chosen: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Offline tagger: a ticket gets every tag one of whose phrases equals one of its
    discovery tags after trimming and lower-casing both.

    Both sides are reduced to distinct normalized keys and equi-joined on the phrase.
    """
    tickets = chosen.where(F.size("tags") > 0).select("ticket_id")
    ticket_tags = chosen.select("ticket_id", F.explode("tags").alias("t")).select(
        "ticket_id", normalize_phrase(F.col("t")).alias("phrase")
    ).distinct()
    phrases = scan_taxonomy(taxonomy).select("tag_name", normalize_phrase(F.col("phrase")).alias("phrase")).distinct()
    matched = ticket_tags.join(phrases, "phrase", "inner").groupBy("ticket_id").agg(
        F.array_join(F.array_sort(F.collect_set("tag_name")), ", ").alias("subcategory")
    )
    return tickets.join(matched, "ticket_id", "left").select(
        "ticket_id", F.coalesce("subcategory", F.lit("")).alias("subcategory")
    )


MIN_FUZZY = 6  # characters from which on a phrase may be misspelt


def _one_deleted(text):
    """The text itself and every text that one deleted character makes of it."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.array_distinct(F.concat(F.array(text), F.transform(
        places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))))


def similar_phrases(tags: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, tag_name) for each distinct `phrase` of `tags` that equals or misspells one in `phrases`.

    One letter may be missing, added, replaced or swapped with the next; digits must be the same, since
    'error 502' is no slip for 'error 504'. Two texts so close share a text with one character deleted, so an
    equi-join on those finds them without comparing every two. An exact match rules out the others.
    """
    asked = tags.select("phrase").distinct()
    exact = asked.join(phrases, "phrase")
    index = phrases.where(F.length("phrase") >= MIN_FUZZY).select("tag_name", F.col("phrase").alias("known"), F.explode(_one_deleted(F.col("phrase"))).alias("key"))
    rest = asked.join(phrases, "phrase", "left_anti").where(F.length("phrase") >= MIN_FUZZY)
    met = rest.select("phrase", F.explode(_one_deleted(F.col("phrase"))).alias("key")).join(index, "key")
    letters, digits = (lambda c: F.array_sort(F.split(c, "")), lambda c: F.regexp_replace(c, "[^0-9]", ""))
    edits = F.levenshtein("phrase", "known")
    close = (edits <= 1) | ((edits == 2) & (letters("phrase") == letters("known")))
    return exact.unionByName(met.where(close & (digits("phrase") == digits("known"))).select("phrase", "tag_name")).distinct()


def standardize_tags_by_similar_phrases(chosen: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """As `standardize_tags_by_phrases`, but misspelt discovery tags match too."""
    ticket_tags = chosen.select("ticket_id", F.explode("tags").alias("t")).select("ticket_id", normalize_phrase(F.col("t")).alias("phrase")).distinct()
    phrases = scan_taxonomy(taxonomy).select("tag_name", normalize_phrase(F.col("phrase")).alias("phrase")).distinct()
    matched = ticket_tags.join(similar_phrases(ticket_tags, phrases), "phrase").groupBy("ticket_id").agg(
        F.array_join(F.array_sort(F.collect_set("tag_name")), ", ").alias("subcategory"))
    return chosen.where(F.size("tags") > 0).select("ticket_id").join(matched, "ticket_id", "left").na.fill("", ["subcategory"])


def taxonomy_text(taxonomy: DataFrame):
    """The whole taxonomy as one JSON text, evaluated once as a scalar subquery.

    Entries are ordered by tag name so equal inputs always give equal requests.
    """
    entry = F.struct(F.col("tag_name").alias("name"), "definition", F.col("raw_tags").alias("phrases"))
    return taxonomy.agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e)).alias("t")
    ).scalar()


TAGGING_INSTRUCTIONS = (
    "Map the support ticket below to zero or more tags of the standard tag list. "
    "Use only tag names from the list, exactly as written. Reply with one JSON object "
    'of the form {"tag_names": "Name A, Name B"} and nothing else; use an empty string '
    "when no tag fits.\n\n"
)


def tagging_prompts(tagged: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One tagging request per distinct (summary, raw tags) pair, with the number of
    distinct tickets sharing it and the whole taxonomy in the text."""
    inputs = tagged.groupBy("summary", "raw_discovery_tags").agg(F.count_distinct("ticket_id").alias("tickets"))
    prompt = F.concat(
        F.lit(TAGGING_INSTRUCTIONS),
        F.lit("Summary: "), F.col("summary"), F.lit("\n"),
        F.lit("Discovery tags: "), F.col("raw_discovery_tags"), F.lit("\n\n"),
        F.lit("Standard tags (name, definition, example phrases):\n"), taxonomy_text(taxonomy),
    )
    return inputs.select("summary", "raw_discovery_tags", "tickets", prompt.alias("prompt"))


def review_phrases(chosen: DataFrame, subcategories: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The taxonomy's example phrases next to the tags that tickets with those phrases really get.

    One row per phrase and standard tag that the taxonomy lists or a ticket has together, with the tickets
    that have both, the phrase and the tag.  `lift` above 1 means that they meet more often than by chance.
    """
    phrases = lambda tags: F.array_distinct(F.filter(F.transform(tags, normalize_phrase), lambda p: p != ""))
    names = F.array_distinct(F.filter(F.split("subcategory", ", "), lambda n: n != ""))
    tickets = cut_lineage(subcategories.where("status = 'ok'").join(chosen.select("ticket_id", "tags"), "ticket_id").select(
        phrases(F.col("tags")).alias("phrases"), names.alias("names")), "ticket-phrases")
    count = F.count("*")
    both = tickets.select(F.explode("phrases").alias("phrase"), "names").select("phrase", F.explode("names").alias("tag_name")).groupBy("phrase", "tag_name").agg(count.alias("tickets_both"))
    having = tickets.select(F.explode("phrases").alias("phrase")).groupBy("phrase").agg(count.alias("tickets_phrase"))
    tagged = tickets.select(F.explode("names").alias("tag_name")).groupBy("tag_name").agg(count.alias("tickets_tag"))
    listed = taxonomy.select(F.explode(phrases(F.col("raw_tags"))).alias("phrase"), "tag_name").distinct().withColumn("listed", F.lit(True))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    met = listed.join(both, ["phrase", "tag_name"], "full_outer").join(having, "phrase", "left").join(tagged, "tag_name", "left").select(
        "phrase", "tag_name", F.coalesce("listed", F.lit(False)).alias("listed"), *map(zero, ("tickets_both", "tickets_phrase", "tickets_tag")))
    chance = F.col("tickets_phrase").cast("double") * F.col("tickets_tag")
    return met.withColumn("lift", F.when(chance > 0, F.col("tickets_both").cast("double") * tickets.agg(count).scalar() / chance))
