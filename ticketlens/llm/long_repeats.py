"""Removal of long byte strings that an earlier document already has.

Every string of LENGTH bytes that also starts in a document with a smaller id is removed, judged on the
input. Equal strings must meet in one task without moving every suffix there. A sparse sample of
positions does that: in each string, the run of GRAM bytes with the smallest hash is its anchor, so equal
strings have equal anchors (a string synchronising set, D. Kempa and T. Kociumaka, 2019).

1. Neighbouring strings share an anchor, so one record describes them all: the anchor's hash and the
   hash of the bytes that they cover. Records are dealt to buckets by anchor; each task sorts one.
2. Where an earlier document has the same bytes around the anchor, all strings of the record go. Where
   bytes differ, a repeat starts or ends: only there are strings compared one by one, again by bucket.
3. Each document joins its findings and loses the covered bytes.

Equality is that of 64-bit hashes within one anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.textbytes import TextBatch, distinct, mix, small_batches
from ticketlens.session import cut_lineage

LENGTH, GRAM = 50, 20
SPAN = LENGTH - GRAM + 1  # possible anchors of one string
LOW = np.uint64(0xFFFFFFFF)
RECORDS = "bucket int, keys binary, wholes binary, docs binary, places binary"
PLACES = "doc_id long, sure binary, open binary"


def anchored_runs(batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of neighbouring strings with one anchor, the anchor's hash, the text's index."""
    n = len(batch.data) - LENGTH + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none.astype(np.uint64), none
    at = np.arange(n + SPAN - 1)
    grams = batch.hashes(at, at + GRAM)
    least = grams & ~LOW | at.astype(np.uint64)  # the leftmost of equal ones
    for step in (1, 2, 4, 8, SPAN - 16):
        least = np.minimum(least[:-step], least[step:])
    outside = np.zeros(len(batch.data) + 1, np.int64)  # strings that would cross into the next text
    np.add.at(outside, np.maximum(batch.offsets[1:] - LENGTH + 1, batch.offsets[:-1]), 1)
    np.add.at(outside, batch.offsets[1:], -1)
    starts = np.flatnonzero(np.cumsum(outside)[:n] == 0)
    anchor = (least[starts] & LOW).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    first, last = starts[new], starts[np.append(new[1:], len(starts))[:len(new)] - 1]
    return first, last, grams[anchor[new]], batch.text_of(first)


def _by_bucket(buckets: int, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket with the raw values of its records."""
    bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    bucket = bucket[order]
    begins = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
    ends = np.append(begins[1:], len(bucket))[:len(begins)]
    cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(bucket[begins].astype(np.int32)), *(cut(x[order]) for x in (keys, *columns))], ["bucket", "keys", "wholes", "docs", "places"])


def _gather(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All records of a task's bucket."""
    blobs: list[list[bytes]] = [[], [], [], []]
    for batch in batches:
        for blob, column in zip(blobs, batch.columns[1:], strict=True):
            blob += column.to_pylist()
    return tuple(np.frombuffer(b"".join(b), t) for b, t in zip(blobs, (np.uint64, np.uint64, np.int64, np.int64), strict=True))


def _least(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    out = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(out, group, values)
    return out


def _by_document(docs: np.ndarray, places: np.ndarray, sure: np.ndarray) -> pa.RecordBatch:
    """One row for each document with its places, apart by `sure`."""
    order = np.argsort(docs, kind="stable")
    docs, places, sure = docs[order], places[order], sure[order]
    begins = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
    ends = np.append(begins[1:], len(docs))[:len(begins)]
    cut = lambda mark: pa.array([places[a:b][mark[a:b]].tobytes() for a, b in zip(begins.tolist(), ends.tolist(), strict=True)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(docs[begins]), cut(sure), cut(~sure)], ["doc_id", "sure", "open"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The findings of all tasks for this task's documents, one row for each document."""
    _, sure, docs, places = _gather(batches)
    if len(docs):
        yield _by_document(docs, places, sure == 1)


def _record(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            batch = TextBatch(rows.column(1))
            first, last, keys, owner = anchored_runs(batch)
            if len(first):
                place = (first - batch.offsets[owner]) * 64 + last - first + 1
                yield _by_bucket(buckets, keys, batch.hashes(first, last + LENGTH), rows.column(0).to_numpy()[owner], place)
    return run


def _compare_records(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, wholes, docs, places = _gather(batches)
        if not len(keys):
            return
        one, whole = distinct(wholes)
        earliest = _least(docs, whole, len(one))
        some, anchor = distinct(keys)
        low, high = _least(docs, anchor, len(some)), -_least(-docs, anchor, len(some))
        kinds = np.bincount(anchor[one], minlength=len(some))
        sure = earliest[whole] < docs
        matter = sure | ((kinds > 1) & (low < high))[anchor]
        if matter.any():
            yield _by_bucket(buckets, mix(docs[matter].astype(np.uint64)), sure[matter].astype(np.uint64), docs[matter], places[matter])
    return run


def _spans(lists: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x or b"", np.int64) for x in lists.to_pylist()]


def _single(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            batch = TextBatch(rows.column(1))
            each = _spans(rows.column(2))
            places, owner = np.concatenate(each), np.repeat(np.arange(len(each)), [len(x) for x in each])
            counts = places % 64
            owner = np.repeat(owner, counts)
            start = np.repeat(places // 64 - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            if len(start):
                at = start + batch.offsets[owner]
                keys = batch.hashes(at, at + LENGTH)
                yield _by_bucket(buckets, keys, np.zeros(len(keys), np.uint64), rows.column(0).to_numpy()[owner], start * 64 + 1)
    return run


def _compare_strings(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, _, docs, places = _gather(batches)
        if not len(keys):
            return
        some, which = distinct(keys)
        gone = _least(docs, which, len(some))[which] < docs
        if gone.any():
            yield _by_bucket(buckets, mix(docs[gone].astype(np.uint64)), np.ones(int(gone.sum()), np.uint64), docs[gone], places[gone])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in small_batches(batches):
        batch = TextBatch(rows.column(1))
        kept, removed, spans = [], [], []
        for begin, end, sure, more in zip(batch.offsets[:-1], batch.offsets[1:], _spans(rows.column(2)), _spans(rows.column(3)), strict=True):
            places = np.concatenate((sure, more))
            cover = np.zeros(end - begin + 1, np.int64)
            np.add.at(cover, places // 64, 1)
            np.add.at(cover, places // 64 + places % 64 + LENGTH - 1, -1)
            gone = np.cumsum(cover)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            kept.append(batch.data[begin:end][~gone].tobytes())
        yield pa.RecordBatch.from_arrays([
            rows.column(0), pa.array(np.diff(batch.offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
            pa.array([hashlib.sha256(x).hexdigest() for x in kept]), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_long_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and `kept`.

    `kept` holds the remaining bytes, which may cut a character. A null text counts as empty. Repeats
    within a document, or between rows with the same id, stay. Rows without an id are left out, and
    other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = lambda records: records.repartitionById(buckets, F.col("bucket"))
    by_document = lambda findings: dealt(findings).mapInArrow(_unpack, PLACES)

    found = cut_lineage(by_document(dealt(docs.mapInArrow(_record(buckets), RECORDS)).mapInArrow(_compare_records(buckets), RECORDS)), "repeats")
    asked = docs.join(found.select("doc_id", "open"), "doc_id")
    more = by_document(dealt(asked.mapInArrow(_single(buckets), RECORDS)).mapInArrow(_compare_strings(buckets), RECORDS)).select("doc_id", F.col("sure").alias("more"))
    return docs.join(found.select("doc_id", "sure"), "doc_id", "left").join(more, "doc_id", "left") \
        .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
