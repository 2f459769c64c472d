"""Positions of regular-expression matches in a text, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128
NO_SPANS = "array<struct<start:int,end:int,value:string,part:string,before:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` with `value` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sum(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, x: total + x)


def find_spans(text: Column, pattern: str, part: int = 0, before: str | None = None) -> Column:
    """Leftmost non-overlapping matches as (start, end, value, part, before), in code points, end exclusive.

    `part` is a group of the pattern. `before` is what the first group of another pattern finds in the text
    between the last match and this one. The pattern must not match an empty text. The pieces between
    matches give the positions; sums run over blocks of pieces, so many matches stay cheap.
    """
    def place(x: Column) -> Column:
        def block(_: Column, b: Column) -> Column:
            first = b * BLOCK

            def spans(before_block: Column) -> Column:
                def span(value: Column, i: Column) -> Column:
                    start = before_block + _sum(F.slice(x["steps"], first + 1, i)) + F.get(x["gaps"], first + i)
                    return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), F.get(x["parts"], first + i).alias("part"), F.get(x["befores"], first + i).alias("before"))
                return F.transform(F.slice(x["found"], first + 1, F.lit(BLOCK)), span)
            return let(_sum(F.slice(x["blocks"], F.lit(1), b)), spans)
        return F.flatten(F.transform(x["blocks"], block))

    def steps(x: Column) -> Column:
        return F.struct(x["found"].alias("found"), x["parts"].alias("parts"), x["befores"].alias("befores"), x["gaps"].alias("gaps"), F.zip_with(
            x["found"], F.slice(x["gaps"], F.lit(1), F.size(x["found"])), lambda value, gap: F.length(value) + gap).alias("steps"))

    def blocks(x: Column) -> Column:
        ends = F.sequence(F.lit(0), F.floor((F.size(x["steps"]) - 1) / BLOCK).cast("int"))
        return F.struct(x["found"].alias("found"), x["parts"].alias("parts"), x["befores"].alias("befores"), x["gaps"].alias("gaps"), x["steps"].alias("steps"), F.transform(
            ends, lambda b: _sum(F.slice(x["steps"], b * BLOCK + 1, F.lit(BLOCK)))).alias("blocks"))

    def locate(found: Column) -> Column:
        parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(part)) if part else found

        def measure(pieces: Column) -> Column:
            befores = F.array().cast("array<string>") if before is None else F.transform(pieces, lambda x: F.regexp_extract(x, before, 1))
            return F.struct(found.alias("found"), parts.alias("parts"), befores.alias("befores"), F.transform(pieces, F.length).alias("gaps"))

        return F.when(F.size(found) > 0, let(let(let(let(F.split(text, pattern, -1), measure), steps), blocks), place)).otherwise(F.array().cast(NO_SPANS))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), locate)


def tagged(spans: Column, kind: str, rank: int) -> Column:
    """The spans with their kind, in an order that sorts by start and then by `rank`."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def listed(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
