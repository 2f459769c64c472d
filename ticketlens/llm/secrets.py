"""Secrets in texts: known forms, and strings whose characters look random.

Known forms are assignments to names such as `password`, cloud access keys and long hexadecimal runs.
Further strings are found by Shannon entropy. A window slides over every long unbroken string; as it
moves by one character, the sum behind the entropy changes only by the counts of the character that
leaves and the one that enters. The limit depends on the character class, since a random
hexadecimal string has less entropy than a random mixed one. Allow-listed shapes are left alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.spans import NO_SPANS, find_spans, let, listed, tagged

KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"

WINDOW = 20
PIECE = 64  # windows read at a time in a long string
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Bits per character that the most random window of a string must reach, by character class.
MIN_BITS = {"hex": 3.0, "mixed": 3.7}
# Identifiers that look random but open nothing: UUIDs, file or URL paths, dates and times, rulers.
ALLOWED = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^/?([a-z0-9_-]+/)+[a-z0-9_-]*$|^[0-9T_+-]+$|^([-=_+/])\3*$|(?i:example|sample|placeholder)"


def _bits(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(0.0)


def _count(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def max_window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of that many characters."""
    first = F.substring(value, 1, window)
    begin = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(_bits(_count(first, c))))

    def slide(state: Column, i: Column) -> Column:
        kept = F.substring(value, i + 1, F.lit(window - 1))
        leaves, enters = _count(kept, F.substring(value, i, F.lit(1))), _count(kept, F.substring(value, i + window, F.lit(1)))
        total = state["sum"] - _bits(leaves + 1) + _bits(leaves) + _bits(enters + 1) - _bits(enters)
        return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"))

    moves = F.when(F.length(value) > window, F.sequence(F.lit(1), F.length(value) - window)).otherwise(F.array().cast("array<int>"))
    start = let(begin, lambda b: F.struct(b.alias("sum"), b.alias("least")))
    return math.log2(window) - F.aggregate(moves, start, slide, lambda s: s["least"]) / window


def has_random_window(value: Column, least: Column, window: int = WINDOW) -> Column:
    """Whether any window of `value` reaches `least` bits per character; false for a shorter value.

    Long strings are read in pieces that share all but one character of a window, so the work grows with
    the length, and stops at the first such window's piece.
    """
    pieces = F.regexp_extract_all(value, F.lit(rf"(?s)(?=(.{{{window},{PIECE + window - 1}}}+)).{{1,{PIECE}}}+"), F.lit(1))
    return F.exists(pieces, lambda piece: max_window_entropy(piece, window) >= least)


def _random(value: Column) -> Column:
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(ALLOWED)
    least = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), MIN_BITS["hex"]).otherwise(MIN_BITS["mixed"])
    return F.when(mixed, has_random_window(value, least)).otherwise(False)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: spans of the known forms (`base`) and of random strings (`random`).

    Spans are (start, rank, end, kind) in code points, ordered by start. A random string that overlaps
    a known form is not reported again. A null text has no spans; rows are judged one by one, so
    repeated rows, null ids and other columns have no effect.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast(NO_SPANS)
    assign = F.when(F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")), F.filter(find_spans(text, ASSIGN, 1), lambda s: F.length(s["part"]) >= 8)).otherwise(none)
    access = F.when(F.contains(text, F.lit("AKIA")), F.filter(find_spans(text, ACCESS), lambda s: F.length(s["value"]) >= 16)).otherwise(none)
    found = docs.select(F.col("doc_id").cast("long"), F.inline(F.array(F.struct(
        F.array_sort(F.concat(tagged(assign, "assign", 0), tagged(access, "access", 1), tagged(find_spans(text, HEX), "hex", 2))).alias("base"),
        F.filter(find_spans(text, CANDIDATE), lambda s: _random(s["value"])).alias("strings")))))
    fresh = F.filter("strings", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.select("doc_id", "base", tagged(fresh, "random", 3).alias("random"))


def secret_digest(docs: DataFrame) -> DataFrame:
    """Counts by kind, a hash of the known forms' spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                                     listed(F.array_sort(F.concat("base", "random"))).alias("spans"))
