"""Spreadsheet hyperlink formulas for report ids, and recovery of ids from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# In '=HYPERLINK("url", "id")' the id sits between the third and fourth double quote.
_FORMULA_ID = '^(?:[^"]*"){3}([0-9]+)"'
# In a plain URL the id is everything after the last '/'.
_URL_ID = "(?s)^http.*/([0-9]+)\\z"


def hyperlink(base_url: str, id_col: Column) -> Column:
    """'=HYPERLINK("<base><id>", "<id>")' with the id in plain decimal."""
    text = id_col.cast("string")
    return F.concat(F.lit('=HYPERLINK("'), F.lit(base_url), text, F.lit('", "'), text, F.lit('")'))


def id_from_link(cell: Column) -> Column:
    """The id in a link formula or plain URL cell; NULL for anything else."""
    from_formula = F.regexp_extract(cell, _FORMULA_ID, 1)
    from_url = F.regexp_extract(cell, _URL_ID, 1)
    digits = (
        F.when(cell.startswith("=HYPERLINK("), from_formula)
        .when(cell.startswith("http"), from_url)
    )
    return F.nullif(digits, F.lit("")).try_cast("bigint")
