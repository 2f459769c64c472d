import json

import pytest
from pyspark.sql import functions as F

from ticketlens.functions.jsontext import single_json_value, with_unwrapped
from ticketlens.functions.links import hyperlink, id_from_link
from ticketlens.functions.text import WHITESPACE, clean_message, email_domain
from ticketlens.functions.time import iso_text, window_start


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


CLEANING_CASES = [
    ("<p>Hello **world**</p>", "Hello world"),
    ("api_key __x__", "apikey x"),
    ("a\n \n\n b", "a\n b"),
    ("a\r\n\r\nb", "a\r\nb"),
    ("a < b and c > d", "a  d"),
    ("Jo <jo@a.example>", "Jo"),
    ("x &amp; y", "x &amp; y"),
    ("<>", "<>"),
    (" hi \n", "hi"),
    ("<br>", ""),
    ("a\n" + " " * 5000 + "b", "a\n" + " " * 5000 + "b"),
    ("\x1chi\x1f", "hi"),
]


def test_clean_message_cases(spark):
    got = one_column(spark, [c for c, _ in CLEANING_CASES], clean_message)
    assert got == [want for _, want in CLEANING_CASES]


def test_whitespace_matches_python_definition():
    assert all(ch.isspace() for ch in WHITESPACE)
    assert " " in WHITESPACE and "\x1c" in WHITESPACE and "​" not in WHITESPACE


def test_email_domain_rule(spark):
    got = one_column(spark, ["a@b@c", "a@", "a", None, " x@Y.test "], email_domain)
    assert got == ["b", "", None, None, "Y.test "]


JSON_CASES = [
    '{"a":1}', '  {"a":"x"}  ', '{"a":1}\n', '[1]', '"s"', '1', 'null',
    '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1}]  [', '{"a":1},0', '{"a":1', '', '   ',
    "{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":[1,{"b":[]}]}', '{"a":"]"}', '{"a":"\\u00e9"}',
]


def python_single_value(text):
    try:
        json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        return True
    except ValueError:
        return False


def test_single_json_value_agrees_with_a_strict_parser(spark):
    got = one_column(spark, JSON_CASES, single_json_value)
    assert got == [python_single_value(t) for t in JSON_CASES]


UNWRAP_CASES = [
    ('```json\n{"a": 1}\n```', '{"a": 1}'),
    ('```json\n{"a": 1}\n```\n', '{"a": 1}'),
    ('  {"a": "it\\\'s"}  ', '{"a": "it\'s"}'),
    ("```", ""),
    ('{"a": 1}\n```', '{"a": 1}'),
    ("plain", "plain"),
    (None, None),
]


def test_unwrap_reply(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(UNWRAP_CASES)], "i int, reply string")
    got = [r.unwrapped for r in with_unwrapped(df, "reply", "unwrapped").orderBy("i").collect()]
    assert got == [want for _, want in UNWRAP_CASES]


def test_ids_from_links(spark):
    cells = ['=HYPERLINK("https://t.example/7", "7")', "https://t.example/a/7", "ticket 7", "",
             '=HYPERLINK("https://t.example/7", "x")', "http://x/", '=HYPERLINK("u", "99999999999999999999")']
    assert one_column(spark, cells, id_from_link) == [7, 7, None, None, None, None, None]


def test_link_round_trip(spark):
    ids = [0, 7, 123456789012]
    got = one_column(spark, ids, lambda c: id_from_link(hyperlink("https://t.example/x/", c)), "bigint")
    assert got == ids


def test_iso_text(spark):
    df = spark.sql("SELECT TIMESTAMP'2024-01-02 03:04:05' AS a, TIMESTAMP'2024-01-02 03:04:05.000120' AS b")
    row = df.select(iso_text(F.col("a")), iso_text(F.col("b"))).first()
    assert tuple(row) == ("2024-01-02T03:04:05", "2024-01-02T03:04:05.000120")


@pytest.mark.parametrize("as_of,start", [("2024-12-31", "2023-12-31"), ("2024-02-29", "2023-02-28"),
                                         ("2025-03-31", "2024-03-31")])
def test_window_start_clamps_day(as_of, start):
    assert window_start(as_of, 12).date().isoformat() == start
