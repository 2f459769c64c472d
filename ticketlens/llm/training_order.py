"""Token sequences in training order: a keyed permutation deals them to slots in fixed-stride shards.

Texts become one stream of token ids in each input partition, cut into sequences of equal length. A
sequence's running number is permuted by a Feistel network; where a result lies outside the range, the
network is applied again (cycle-walking, J. Black and P. Rogaway, 2002). So each sequence has a slot of
its own, no shuffled index is stored, and the same key gives the same order. Shards hold consecutive
slots in records of equal size: a trainer reads them in sequence, and resumes at slot s by seeking to
record s.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.textbytes import TextBatch, mix, small_batches
from ticketlens.llm.token_ids import SLICE_BYTES, WordEncoder

ROUNDS = 6
RECORD_HEAD = 8  # bytes: id of the document that the first token belongs to


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of running numbers below `size`: a permutation of 0 to size - 1 for every key."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key & (1 << 64) - 1], np.uint64)))

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        return left << half | right

    out = network(index.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= size)):
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, length: int) -> Iterator[np.ndarray]:
    """Records of consecutive tokens, one row each; the last is filled up with end tokens."""
    tokens, owners = np.zeros(0, np.uint16), np.zeros(0, np.int64)

    def records(n: int) -> np.ndarray:
        heads = owners[:n * length:length].astype("<i8").view(np.uint8).reshape(n, RECORD_HEAD)
        return np.concatenate((heads, tokens[:n * length].astype("<u2").view(np.uint8).reshape(n, 2 * length)), 1)

    for batch in small_batches(batches, limit=SLICE_BYTES):
        more, stops = encoder.encode(TextBatch(batch.column(1)))
        ids = batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
        tokens, owners = np.concatenate((tokens, more)), np.concatenate((owners, np.repeat(ids, np.diff(stops, prepend=0))))
        if n := len(tokens) // length:
            yield records(n)
            tokens, owners = tokens[n * length:], owners[n * length:]
    if len(tokens):
        fill = length - len(tokens)
        tokens, owners = np.concatenate((tokens, np.full(fill, encoder.end, np.uint16))), np.concatenate((owners, np.full(fill, -1)))
        yield records(1)


def write_training_order(docs: DataFrame, ranks: bytes, path: str, length: int = 512, per_shard: int = 8192, key: int = 1) -> int:
    """Write all texts of `docs` as shards under `path`; returns the number of sequences.

    `ranks` is the content of a .tiktoken file with fewer than 65,536 ids. Record s of the whole is the
    document id and `length` little-endian 16-bit token ids, then a newline; it lies in `shard=`
    s // per_shard. A null or empty text gives an end token only, and a null id is written as -1.

    Texts are encoded twice, to count and to write, which costs less than storing them in between.
    Both passes must see the same partitions, so `docs` must come from stored files.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = WordEncoder.shared(shared.value), 0
        for batch in small_batches(batches, limit=SLICE_BYTES):
            total += encoder.count(TextBatch(batch.column(1)))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "n": [-(-total // length)]})

    counts = {r["part"]: r["n"] for r in rows.mapInArrow(count, "part long, n long").collect()}  # one number for each partition
    begins, size = {}, 0
    for part in sorted(counts):
        begins[part], size = size, size + counts[part]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for records in _sequences(batches, WordEncoder.shared(shared.value), length):
            n, width = records.shape
            slots = permute(begins[part] + done + np.arange(n), size, key)
            done += n
            bounds = pa.array(np.arange(n + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.Array.from_buffers(pa.binary(), n, [None, bounds.buffers()[1], pa.py_buffer(records)])], ["slot", "record"])
        if done != counts.get(part, 0):
            raise ValueError("the input's partitions changed between counting and writing; store it first")

    shards = -(-size // per_shard)
    placed = rows.mapInArrow(place, "slot long, record binary").withColumn("shard", F.floor(F.col("slot") / per_shard))
    placed.repartitionById(max(1, shards), F.col("shard").cast("int")).sortWithinPartitions("shard", "slot") \
        .select("shard", F.col("record").cast("string").alias("value")).write.partitionBy("shard").text(path)
    return size


def read_training_order(spark: SparkSession, path: str, length: int = 512, per_shard: int = 8192, start: int = 0) -> DataFrame:
    """(slot, shard, doc_id, tokens) of every sequence from slot `start` on, read from the shards."""
    width = RECORD_HEAD + 2 * length + 1
    schema = "slot long, shard long, doc_id long, tokens array<int>"
    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # an empty table was written
        return spark.createDataFrame([], schema)
    files = files.where(F.col("shard") >= start // per_shard).select(F.col("shard").cast("long"), "content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                records = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, width)
                slots = shard * per_shard + np.arange(len(records))
                records, slots = records[slots >= start], slots[slots >= start]
                tokens = np.ascontiguousarray(records[:, RECORD_HEAD:-1]).view("<u2").astype(np.int32).ravel()
                yield pa.RecordBatch.from_arrays([
                    pa.array(slots), pa.array(np.full(len(slots), shard)), pa.array(np.ascontiguousarray(records[:, :RECORD_HEAD]).view("<i8").ravel()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(slots) + 1, dtype=np.int32) * length), pa.array(tokens)),
                ], ["slot", "shard", "doc_id", "tokens"])

    return files.mapInArrow(parse, schema)
