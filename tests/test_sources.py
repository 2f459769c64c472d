"""Scans of the raw file formats give the same rows as the table scans.

The files written here (ticket lines, route rows, tags, report cells) are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from ticketlens.operators import tickets as tk
from ticketlens.sources import files, sinks
from ticketlens.sources.tables import Tables


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_export_files_scan_like_the_table(spark, work_dir):
    folder = local(work_dir) + "/export"
    os.makedirs(folder)
    lines = ['{"id": 1, "requester_id": 2, "comments": [{"author_id": 2, "body": "hi"}]}', "", "[1]",
             '{"id": 3}']
    with open(f"{folder}/tickets-01.jsonl", "w") as out:
        out.write("\n".join(lines) + "\n")
    export = files.scan_ticket_export_files(spark, folder)
    assert export.count() == 4 and {r.export_file for r in export.collect()} == {"tickets-01.jsonl"}
    assert sorted(r.ticket_id for r in tk.scan_ticket_jsonl(export).collect()) == [1, 3]
    assert [r.reason for r in tk.quarantine_ticket_lines(export).orderBy("line_id").collect()] == \
        ["invalid_json", "not_object"]


def test_segment_csv_files_keep_extra_columns_and_row_order(spark, work_dir):
    folder = local(work_dir) + "/routes"
    os.makedirs(folder)
    with open(f"{folder}/vip_conversations.csv", "w") as out:
        out.write('Id,business_id,business_order_count,note\n7,1,3,"a, b"\n8,2,,x\n')
    with open(f"{folder}/verified_conversations.csv", "w") as out:
        out.write("Id,business_id,business_order_count,note\n7,5,1,y\n")
    routes = files.scan_segment_csv(spark, folder)
    assert set(routes.columns) >= {"ticket_id", "business_id", "business_order_count", "note", "route_file", "seq"}
    first = {r.ticket_id: (r.business_type, r.business_id) for r in tk.first_route_per_ticket(routes).collect()}
    assert first == {7: ("vip", 1), 8: ("vip", 2)}
    assert routes.where(F.col("note") == "a, b").count() == 1


def test_taxonomy_json(spark, work_dir):
    path = local(work_dir) + "/tags.json"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    doc = {"Standardized_Issue_Tags": [{"tag_name": "A", "definition": "d", "raw_tags": ["x", "y, z", "x"]},
                                       {"tag_name": "B", "definition": "e", "raw_tags": []}]}
    with open(path, "w") as out:
        json.dump(doc, out, indent=2)
    taxonomy = files.scan_taxonomy_json(spark, path)
    assert sorted((r.tag_name, tuple(r.raw_tags)) for r in taxonomy.collect()) == [("A", ("x", "y, z", "x")), ("B", ())]


def test_report_csv_reads_cells_as_text(spark, work_dir):
    path = local(work_dir) + "/report.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    header = ("ticket_id,business_id,business_type,business_order_count,summary,raw_discovery_tags,category,"
              "subcategory,user_intent_failed,error_code,system_message,affected_component,description,"
              "resolution,root_cause_hypothesis")
    row = '"=HYPERLINK(""https://t.example/7"", ""7"")",,vip,3,"two\nlines",,,,,,,,,,'
    with open(path, "w") as out:
        out.write(header + "\n" + row + "\n")
    (r,) = files.scan_report_csv(spark, path).collect()
    assert r.ticket_id == '=HYPERLINK("https://t.example/7", "7")' and r.summary == "two\nlines"
    assert r.business_id == "" and r.business_order_count == "3"


def test_transcript_arrays_come_back_unchanged(spark, work_dir):
    columns = "ticket_id bigint, business_id bigint, business_order_count bigint, business_type string, cleaned_conversation string"
    rows = [(1, 10, 3, "vip", 'Agent:\nsaid "é" \\ 😀\n\nMerchant:\nok'), (2, None, None, "vip", ""), (1, 10, 3, "verified", "x")]
    sinks.write_transcript_json(spark.createDataFrame(rows, columns), work_dir)
    assert sorted(map(tuple, files.scan_transcript_json(spark, work_dir).collect()), key=str) == \
        sorted([(t, b, n, kind, text) for t, b, n, kind, text in rows], key=str)


def test_transcript_files_by_hand_and_missing_segments(spark, work_dir):
    folder = local(work_dir)
    os.makedirs(folder)
    with open(f"{folder}/vip_conversations.json", "w") as out:
        out.write('[\n {"cleaned_conversation": "a", "note": 1,\n  "Id": 5},\n {"Id": 6, "business_id": null}]')
    with open(f"{folder}/verified_conversations.json", "w") as out:
        out.write("[]")
    with pytest.warns(UserWarning, match="unverified"):
        got = files.scan_transcript_json(spark, work_dir)
    assert sorted(map(tuple, got.collect())) == [(5, None, None, "vip", "a"), (6, None, None, "vip", None)]


def test_segment_csv_files_follow_their_own_headers(spark, work_dir):
    folder = local(work_dir) + "/my routes"
    os.makedirs(folder)
    with open(f"{folder}/vip_conversations.csv", "w") as out:
        out.write("Id,business_id,business_order_count\n7,1,3\n")
    with open(f"{folder}/verified_conversations.csv", "w") as out:
        out.write("business_id,extra,Id\n5,e,8\n6,,9\n")
    routes = files.scan_segment_csv(spark, folder).orderBy("seq").collect()
    assert [(r.ticket_id, r.business_id, r.business_order_count, r.extra) for r in routes] == [
        (8, 5, None, "e"), (9, 6, None, None), (7, 1, 3, None)]


def test_tables_without_a_declared_column_are_refused(spark, work_dir):
    spark.createDataFrame([(1, "x", "y")], "business_id long, main string, verification_status string").write.parquet(
        f"{work_dir}/businesses.parquet")
    with pytest.raises(ValueError, match="email"):
        Tables(spark, work_dir).businesses


def test_export_lines_have_the_same_ids_however_files_are_split(spark, work_dir):
    folder, want = local(work_dir) + "/split-export", []
    os.makedirs(folder)
    for name, n in (("b", 40), ("a", 300), ("c", 1), ("d", 0)):
        rows = [f"{name}{i} " + "x" * (i % 50) for i in range(n)]
        with open(f"{folder}/{name}.jsonl", "w", encoding="utf-8") as file:
            file.write("".join(f"{r}\n" for r in rows))
        want += [(f"{name}.jsonl", r) for r in rows]
    want = [(i, *row) for i, row in enumerate(sorted(want, key=lambda r: r[0]))]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in (size, "1000", "5000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            got = files.scan_ticket_export_files(spark, folder)
            assert sorted(map(tuple, got.collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
