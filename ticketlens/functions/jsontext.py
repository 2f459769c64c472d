"""Strict JSON checks and the unwrapping of logged model replies.

`try_parse_json` rejects single quotes, NaN, leading zeros, but it
stops after the first value and ignores whatever follows.  `single_json_value` closes
that gap without leaving the JVM: a text holding exactly one JSON value gives an array of
length 1 when wrapped as '[t]' and of length 2 as '[t,0]'.  Trailing text either breaks
the first array, adds elements to it, or (when it starts with ']') ends it early, which
the second array then exposes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import WS_NO_NEWLINE_CLASS, trim_ws

FENCE = "```"


def single_json_value(text: Column, parsed: Column | None = None) -> Column:
    """True when `text`, outer JSON white space aside, is exactly one strict JSON value.

    `parsed` is the text's `try_parse_json`, when the caller already has it as a column;
    it supplies the strictness (no single quotes, unescaped control characters, NaN or
    leading zeros), the two array lengths the 'nothing follows' part.
    """
    parsed = F.try_parse_json(text) if parsed is None else parsed
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(one & two & parsed.isNotNull(), F.lit(False))


def kind(value: Column) -> Column:
    """Type of a variant value: 'OBJECT<..>', 'ARRAY<..>', 'STRING', 'BIGINT', 'VOID', ..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(kind(value).startswith("OBJECT"), F.lit(False))


def is_integer(value: Column) -> Column:
    return F.coalesce(kind(value).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit(False))


def with_strict_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """Adds column `out`: `text` parsed as a variant when it is exactly one strict JSON
    object, else NULL.  The parse is its own column, so it is evaluated once.  Where a key
    is repeated, its last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = f"_{out}_parsed"
    return df.withColumn(parsed, F.try_parse_json(F.col(text))).withColumn(
        out, F.when(single_json_value(F.col(text), F.col(parsed)) & is_object(F.col(parsed)), F.col(parsed))
    ).drop(parsed)


def with_parsed(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Adds parse results as columns produced by a one-row generator.

    Predicates on generated columns stay above the generator, so a later filter on a
    parsed field (including the not-null filters a join infers) is evaluated on the
    result instead of repeating the whole parse below it.
    """
    row = F.struct(*[expr.alias(name) for name, expr in fields.items()])
    return df.select("*", F.inline(F.array(row)))


# The next number of a JSON text, after any strings and other characters before it.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# A number that stands as text behind a NUL, which no strict JSON text contains unescaped.
_QUOTED_NUMBER = r'"\\u0000(-?[0-9][0-9.eE+-]*+)"'


def objects_as_text(text: Column, key: str, fields: tuple[str, ...]) -> Column:
    """The objects of array `key` of a strict JSON object, each as a struct of texts.

    Strings come as given, numbers and booleans as their JSON text, objects and arrays as
    compact JSON with keys in their order, missing and null fields as ''. The JSON reader would
    rewrite numbers (4.10 to 4.1), so they pass through it as marked strings.
    """
    marked = F.regexp_replace(text, _NEXT_NUMBER, r'$1"\\u0000$2"')
    entry = ", ".join(f"{f}: string" for f in fields)
    objects = F.from_json(marked, f"{key} array<struct<{entry}>>")[key]

    def plain(value: Column) -> Column:
        unmarked = F.when(value.startswith("\0"), F.substring(value, 2, 2**31 - 1)).otherwise(
            F.regexp_replace(value, _QUOTED_NUMBER, "$1"))
        return F.coalesce(unmarked, F.lit(""))

    return F.transform(objects, lambda o: F.struct(*[plain(o[f]).alias(f) for f in fields]))


# A leading fence line: three backticks, the rest of that line and its newline.
_OPENING_FENCE = "\\A```[^\\n]*(?:\\n|\\z)"
# A last line that is a fence once trimmed, with the newline before it.
_CLOSING_FENCE = "(?:\\A|\\n)" + WS_NO_NEWLINE_CLASS + "*```" + WS_NO_NEWLINE_CLASS + "*\\z"


def unwrap_reply(reply: Column) -> Column:
    """The reply without code fences, outer white space or \\' escapes.

    Trim; if the text starts with a fence, drop its first line; if the last line is then
    a fence (after trimming), drop it; trim again; turn every \\' into '.  Each step
    refers to the previous one once, so the expression stays linear in size wherever
    the optimizer inlines it.
    """
    text = trim_ws(reply)
    text = F.regexp_replace(text, _OPENING_FENCE, "")
    text = F.regexp_replace(text, _CLOSING_FENCE, "")
    return F.replace(trim_ws(text), F.lit("\\'"), F.lit("'"))


def with_unwrapped(df: DataFrame, reply: str, out: str) -> DataFrame:
    """Adds column `out`: `unwrap_reply` of column `reply`."""
    return df.withColumn(out, unwrap_reply(F.col(reply)))
