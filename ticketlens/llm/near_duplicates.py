"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and components.

A document is the set of its distinct word shingles. Two documents are linked when their sets'
Jaccard similarity reaches the threshold; linked documents form components.

1. Each task computes signatures (O. Ertl, "SuperMinHash", 2017): every element draws a random
   permutation of the slots step by step, which lowers the variance of the estimate, and a document
   stops drawing when no later step can lower a slot.
2. Documents with equal sets collapse to the one with the smallest id.
3. Documents that share a band of signature values are linked to the smallest one in the band's
   bucket. The components of these tentative links are the candidate families.
4. Within a family, full shingle sets decide: a task counts the intersections of all its members at
   once and returns only enough links to join them (union-find). A large family is dealt out as
   blocks; every pair of blocks meets in one task, so no link is missed and no task is unbounded.
5. The components of the confirmed links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.textbytes import TextBatch, mix, small_batches, windows
from ticketlens.operators.components import connect
from ticketlens.session import cut_lineage

BANDS, ROWS = 25, 5  # misses a pair of similarity 0.8 with a probability of 5 in 100,000
SLOTS = BANDS * ROWS
BLOCK_SHINGLES = 400_000  # of a family's shingles, in one block
BLOCK_DOCUMENTS = 4096  # of a family, in one block
COLUMNS = 2048
CELLS = 1 << 22  # of a matrix held at once


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct shingle hashes of each text, sorted by text, with the index of the text.

    A-Z count as a-z. A text with fewer words than a shingle has its whole word sequence as the only
    element; one without words has none.
    """
    batch = TextBatch(texts, lower=True)
    starts, ends, owner = batch.words()
    hashes = batch.hashes(starts, ends)
    runs, first = windows(hashes, owner, words)
    keys, owners = [runs], [owner[first]]
    n_words = np.bincount(owner, minlength=batch.size)
    begin = np.cumsum(n_words) - n_words
    for n in range(1, words):
        short = np.flatnonzero(n_words == n)
        keys.append(windows(np.concatenate([hashes[begin[short] + i][:, None] for i in range(n)], 1).ravel(), np.repeat(short, n), n)[0] + np.uint64(n))
        owners.append(short)
    key, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((key, owner))
    key, owner = key[order], owner[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    return key[new], owner[new], batch.size


def signatures(key: np.ndarray, owner: np.ndarray, size: int, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash values of each set, one row per text. `key` and `owner` as from shingle_sets."""
    values = np.full(size * slots, np.inf)
    places = None
    for step in range(slots):
        draw = mix(key + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        pick = step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        if step == 0:
            slot = pick
        else:
            rows = np.arange(len(key))
            slot = places[rows, pick].astype(np.int64)
            places[rows, pick] = places[:, step]
        np.minimum.at(values, owner * slots + slot, step + (draw >> np.uint64(32)) / 2.0**32)
        going = (values.reshape(size, slots).max(1) >= step + 1)[owner]
        if not going.any():
            break
        key, owner = key[going], owner[going]
        if step == 0:
            places = np.tile(np.arange(slots, dtype=np.int16), (len(key), 1))
            places[np.arange(len(key)), pick[going]] = 0
        else:
            places = places[going]
    return values.reshape(size, slots)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            key, owner, size = shingle_sets(batch.column(1), words)
            counts = np.bincount(owner, minlength=size)
            sums = np.zeros((2, size), np.uint64)
            np.add.at(sums[0], owner, mix(key))
            np.add.at(sums[1], owner, mix(~key))
            values = signatures(key, owner, size).view(np.uint64).reshape(size, BANDS, ROWS)
            bands = np.full((size, BANDS), 1, np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands + values[:, :, row])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(size + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            key, owner, size = shingle_sets(batch.column(1), words)
            bounds = np.searchsorted(owner, np.arange(size + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(key.view(np.int64)))], ["doc_id", "shingles"])
    return run


def confirmed_links(ids: np.ndarray, key: np.ndarray, owner: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the documents whose sets are similar enough, at most one for each document.

    `owner` holds the index into `ids` of each shingle in `key`. Intersections are counted exactly, as
    products of incidence matrices over a few shingles at a time, for a strip of documents against all.
    Only one bit is kept for each pair.
    """
    n = len(ids)
    sizes = np.bincount(owner, minlength=n)
    _, column, copies = np.unique(key, return_inverse=True, return_counts=True)
    shared = copies[column] > 1
    number = np.cumsum(copies > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    n_columns = int(column[-1]) + 1 if len(column) else 0
    height, width = max(1, CELLS // max(n, 1)), max(1, min(COLUMNS, n_columns, CELLS // max(n, 1)))
    similar = np.zeros((n, -(-n // 8)), np.uint8)
    for top in range(0, n, height):
        strip = slice(top, min(top + height, n))
        common = np.zeros((strip.stop - top, n), np.float32)
        for start in range(0, n_columns, width):
            a, b = np.searchsorted(column, (start, start + width))
            part = np.zeros((n, width), np.float32)
            part[owner[a:b], column[a:b] - start] = 1
            if part[strip].any():
                common += part[strip] @ part.T
        common = common.astype(np.int64)
        similar[strip] = np.packbits(100 * common >= percent * (sizes[strip, None] + sizes - common), axis=1)
    links, waiting = [], np.ones(n, bool)
    for root in range(n):  # breadth first through each component
        if not waiting[root]:
            continue
        waiting[root], queue = False, [root]
        while queue:
            near = np.flatnonzero(np.unpackbits(similar[queue.pop()], count=n).view(bool) & waiting)
            waiting[near] = False
            links += [(int(ids[root]), int(ids[x])) for x in near]
            queue += near.tolist()
    return links


def _confirm(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        lists = table["shingles"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), np.diff(np.asarray(lists.offsets)))
        links = confirmed_links(ids, lists.flatten().to_numpy(), owner, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: n_shingles, component_id (smallest doc_id of its component) and kept.

    Documents are linked when `percent` of the union of their shingle sets is common to both. A null
    text, or one without words, has an empty set and is linked with nothing. `doc_id` must be unique;
    rows without one are left out. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    sketches = cut_lineage(docs.mapInArrow(
        _sketches(words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    filled = sketches.where("n_shingles > 0")
    firsts = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"), F.min("n_shingles").alias("n_shingles"))
    banded = firsts.select("first_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    families = connect(banded.join(hubs, "band").select(F.col("first_id").alias("a"), F.col("hub").alias("b")))

    sized = families.join(firsts.select(F.col("first_id").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).alias("blocks"))
    dealt = sized.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", F.pmod(F.xxhash64("node"), "blocks").alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
    ).select("doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    members = docs.join(families.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").mapInArrow(_sets(words), "doc_id long, shingles array<long>")
    links = members.join(dealt, "doc_id").groupBy("component", "i", "j").applyInArrow(_confirm(percent), "a long, b long")
    joined = connect(links)

    ids = firsts.select("set_a", "set_b", "first_id").join(joined.withColumnRenamed("node", "first_id"), "first_id", "left") \
        .select("set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    return sketches.join(ids, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("component_id") == F.col("doc_id"))
