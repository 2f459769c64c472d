"""Text cleaning, white space and e-mail expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space is Unicode white space plus the separators 0x1C-0x1F: exactly the
# characters for which Python's str.isspace() is true.  Derived from that rule.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _char_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


WS_CLASS = _char_class(WHITESPACE)
WS_NO_NEWLINE_CLASS = _char_class(WHITESPACE.replace("\n", ""))

# A newline, then any white space, then a newline, as one longest run.
NEWLINE_RUN = "\\n" + WS_CLASS + "*\\n"

# A tag: '<', one or more characters other than '>', then '>'.
TAG = "<[^>]+>"


def trim_ws(col: Column) -> Column:
    """Trim white space (as defined above) at both ends."""
    return F.trim(col, F.lit(WHITESPACE))


def clean_message(body: Column) -> Column:
    """Remove tags, then '*' and '_', collapse blank-line runs, trim white space."""
    text = F.regexp_replace(body, TAG, "")
    text = F.regexp_replace(text, "[*_]", "")
    text = F.regexp_replace(text, NEWLINE_RUN, "\n")
    return trim_ws(text)


def email_domain(email: Column) -> Column:
    """Second '@'-separated piece: 'a@b@c' -> 'b', 'a@' -> '', no '@' or NULL -> NULL."""
    return F.get(F.split(email, "@"), 1)


def normalize_phrase(text: Column) -> Column:
    """Phrase key for case-insensitive matching: trimmed and lower-cased."""
    return F.lower(trim_ws(text))
