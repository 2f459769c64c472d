import json

from ticketlens.operators import replies as rp
from ticketlens.operators import tickets as tk

from helpers import MemoryTables, ts

# Ticket lines and model replies below are made up for the tests.
LINES = [
    (1, "t.jsonl", json.dumps({"id": 10, "requester_id": 5, "comments": [
        {"author_id": 5, "body": "<p>Payout **stuck**</p>"},
        {"author_id": 9, "body": "We are checking."},
        {"author_id": 9, "body": " <br> "},
        {"author_id": 5, "body": None},
        {"body": "no author"}]})),
    (2, "t.jsonl", ""),
    (3, "t.jsonl", "[1]"),
    (4, "t.jsonl", '[{"id": 3}]'),
    (5, "t.jsonl", '{"id": null}'),
    (6, "t.jsonl", '{"id": "7"}'),
    (7, "t.jsonl", '{"id": 11} trailing'),
    (8, "t.jsonl", '{"id": 12, "requester_id": null, "comments": null}'),
    (9, "t.jsonl", '{"id": 13, "comments": [{"author_id": null, "body": "hi"}]}'),
    (10, "t.jsonl", '{"id": 10, "requester_id": 5, "comments": []}'),
    (11, "t.jsonl", '{"id": 1.5}'),
]


def world(spark, **extra):
    return MemoryTables(spark, ticket_export=LINES, **extra)


def test_quarantine_reasons_and_acceptance_partition(spark):
    t = world(spark)
    reasons = {r.line_id: r.reason for r in tk.quarantine_ticket_lines(t.ticket_export).collect()}
    assert reasons == {2: "invalid_json", 3: "not_object", 4: "not_object", 5: "missing_id",
                       6: "missing_id", 7: "invalid_json", 11: "missing_id"}
    accepted = {r.line_id for r in tk.scan_ticket_jsonl(t.ticket_export).collect()}
    assert accepted == {1, 8, 9, 10}


def test_transcripts_labels_and_empty(spark):
    tickets = tk.scan_ticket_jsonl(world(spark).ticket_export)
    text = {r.line_id: r.transcript for r in tk.assemble_transcript(tickets).collect()}
    assert text[1] == "Merchant:\nPayout stuck\n\nAgent:\nWe are checking.\n\nAgent:\nno author"
    assert text[8] == "" and text[10] == ""
    assert text[9] == "Merchant:\nhi"          # NULL author and NULL requester count as equal
    counts = {r.line_id: (r.comments, r.kept) for r in tk.drop_empty_comments(tickets).collect()}
    assert counts[1] == (5, 3) and counts[8] == (0, 0)


def test_first_route_priority_then_seq(spark):
    routes = MemoryTables(spark, ticket_routes=[
        (3, "verified_conversations.csv", 10, 100, 1, None),
        (1, "unverified_conversations.csv", 10, 101, 2, None),
        (5, "vip_conversations.csv", 10, 102, 3, None),
        (4, "vip_conversations.csv", 10, 103, None, None),
        (2, "other_conversations.csv", 11, 104, 1, None),
        (6, "unverified_conversations.csv", 12, 105, 1, "x@y"),
    ]).ticket_routes
    got = {r.ticket_id: (r.seq, r.business_type) for r in tk.first_route_per_ticket(routes).collect()}
    assert got == {10: (4, "vip"), 12: (6, "unverified")}


def reply(reply_id, ticket, attempt, text, error=None):
    return (reply_id, ticket, attempt, ts("2025-01-01 00:00:00"), text, error)


GOOD = {"summary": "Payout stuck", "raw_discovery_tags": ["payout on hold", "error 502"],
        "technical_issues": [{"category": "Payments & Funds", "error_code": 502, "description": "d",
                              "resolution": None, "system_message": {"a": [1]}}]}


def test_reply_validation_cases(spark):
    cases = [
        (1, "```json\n" + json.dumps(GOOD) + "\n```", True),
        (2, "```json\n" + json.dumps(GOOD) + "\n```\n", True),
        (3, json.dumps({"summary": "Error: gateway", "technical_issues": None}), True),
        (4, json.dumps({"summary": "it\\'s", "technical_issues": []}).replace("\\\\'", "\\'"), True),
        (5, json.dumps(GOOD) + " and some prose", False),
        (6, "not json", False),
        (7, json.dumps({"technical_issues": []}), False),
        (8, json.dumps({"summary": "s", "raw_discovery_tags": "a,b", "technical_issues": []}), False),
        (9, json.dumps({"summary": "s"}), False),
        (10, json.dumps({"summary": "s", "technical_issues": [1]}), False),
        (11, None, False),
        (12, "", False),
    ]
    rows = [reply(i, 100 + i, 1, text) for i, text, _ in cases]
    parsed = {r.reply_id: r for r in rp.parse_analyses(MemoryTables(spark, analysis_replies=rows).analysis_replies).collect()}
    assert {i: parsed[i].valid for i, _, _ in cases} == {i: v for i, _, v in cases}
    assert parsed[1].tags == ["payout on hold", "error 502"] and parsed[1].issue_count == 1
    assert parsed[3].tags == [] and parsed[3].issue_count == 0


def test_outcomes_and_flattening(spark):
    rows = [
        reply(1, 7, 1, "bad"), reply(2, 7, 2, None, "timeout"), reply(3, 7, 3, json.dumps(GOOD)),
        reply(4, 7, 3, json.dumps(GOOD)),                       # logged twice
        reply(5, 8, 1, "bad"), reply(6, 8, 2, None, "timeout"),
        reply(7, 9, 2, json.dumps({"summary": "s", "technical_issues": None})),
        reply(8, 9, 1, json.dumps({"summary": "early", "raw_discovery_tags": ["x"], "technical_issues": []})),
    ]
    parsed = rp.parse_analyses(MemoryTables(spark, analysis_replies=rows).analysis_replies)
    outcomes = {r.ticket_id: (r.status, r.attempts, r.reply_id, r.last_error)
                for r in rp.attempt_outcomes(parsed).collect()}
    assert outcomes == {7: ("ok", 3, 3, None), 8: ("failed", 2, None, "timeout"), 9: ("ok", 1, 8, None)}
    issues = rp.explode_issues(rp.chosen_analyses(parsed))
    rows = {(r.ticket_id, r.position): r for r in issues.collect()}
    assert set(rows) == {(7, 0), (9, 0)}
    assert rows[(7, 0)].error_code == "502" and rows[(7, 0)].resolution == ""
    assert rows[(7, 0)].system_message == '{"a":[1]}' and rows[(7, 0)].subcategory == ""
    assert rows[(7, 0)].raw_discovery_tags == "payout on hold,error 502"
    assert rows[(9, 0)].category == "" and rows[(9, 0)].summary == "early"


def test_tag_names_known_and_unknown(spark):
    replies = [
        (1, 7, 1, ts("2025-01-01 00:00:00"), "{'tag_names': 'A'}"),
        (6, 11, 1, ts("2025-01-01 00:00:00"), "{}"),
        (2, 7, 2, ts("2025-01-01 00:00:00"), '{"tag_names": "B, A,A ,Zed,,"}'),
        (3, 8, 1, ts("2025-01-01 00:00:00"), "```json\n{\"tag_names\": \"A\"}\n```"),
        (4, 9, 1, ts("2025-01-01 00:00:00"), "no json"),
        (5, 10, 1, ts("2025-01-01 00:00:00"), '{"tag_names": 5}'),
    ]
    taxonomy = [("A", "a", ["x"]), ("B", "b", ["y"])]
    t = MemoryTables(spark, tagging_replies=replies, taxonomy=taxonomy)
    first = rp.first_tag_reply(rp.parse_tag_names(t.tagging_replies))
    got = {r.ticket_id: (r.status, r.subcategory, r.unknown_tags) for r in rp.set_subcategory(first, t.taxonomy).collect()}
    assert got == {7: ("ok", "A, B", "Zed"), 8: ("ok", "A", ""), 9: ("failed", "", ""),
                   10: ("failed", "", ""), 11: ("ok", "", "")}


def test_issue_fields_keep_numbers_and_key_order(spark):
    # Made up for the test.
    text = ('{"summary": "s", "technical_issues": [{"error_code": 4.10, "category": 1e3, "description": '
            '{"z": 1.50, "a": ["4.10", 2]}, "resolution": "took 1.50 \\"EUR\\"", "subcategory": true}, {"error_code": -0.0}]}')
    parsed = rp.parse_analyses(MemoryTables(spark, analysis_replies=[reply(1, 1, 1, text)]).analysis_replies)
    first, second = rp.explode_issues(rp.chosen_analyses(parsed)).orderBy("position").collect()
    assert (first.error_code, first.category, first.subcategory) == ("4.10", "1e3", "true")
    assert first.description == '{"z":1.50,"a":["4.10",2]}' and first.resolution == 'took 1.50 "EUR"'
    assert second.error_code == "-0.0" and second.description == ""


def test_shared_address_goes_to_the_first_business_of_the_highest_segment(spark):
    contacts = [(i, "verified", i, "team@agency.example") for i in range(5, 400)] + [(900, "vip", 3, "team@agency.example"), (1, "vip", 9, "one@shop.example")]
    tickets = spark.createDataFrame([(1, 50), (1, 50), (2, 51), (3, None), (4, 52)], "ticket_id long, requester_id long")
    users = spark.createDataFrame([(50, "team@agency.example"), (51, "one@shop.example"), (52, "else@shop.example")], "user_id long, email string")
    got = tk.requester_routes(tickets, users, spark.createDataFrame(contacts, "business_id long, business_type string, order_count long, email string"))
    assert sorted(map(tuple, got.collect())) == [(1, 900, "vip", 3, "team@agency.example"), (2, 1, "vip", 9, "one@shop.example")]
