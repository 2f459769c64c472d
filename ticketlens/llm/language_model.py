"""How probable texts are, by an n-gram model of the whole corpus kept in memory-mapped files.

The model is a trie. Level 1 holds the hashes of all words with their counts. A deeper level holds, for
each context, the words that followed it, as the one number context * words + word; in ascending order these
numbers are pointers from contexts to successors and the successors themselves at once, and Elias-Fano
coding keeps them short. A search for a word runs among its context's successors only.

Probabilities are interpolated: p(word | context) = (1 - w) * count / context count + w * p(word | shorter
context). The weight w depends on how often the context occurred and is fitted by leaving each occurrence out
in turn. A context seen once thereby gets no say, so only those seen twice or more keep their successors.

Each level is counted by one pass over the texts. Tasks add up what they count and send it, packed, to shards.
The numbers are permuted first, and a shard holds one range of them: so no context is too frequent for a task,
and the bits that name the shard are neither sent nor stored. Shards grow in number with the text. The files lie in the
shared folder, where every task maps them and reads the pages it needs; nothing is broadcast.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm import succinct
from ticketlens.llm.textbytes import TextBatch, distinct, small_batches
from ticketlens.session import new_run_dir

END = np.uint64(0x5BD1E995C2B2AE35)  # stands for the end of a text, and before its first word
MIN_CONTEXT = 2  # a context seen once has no other occurrence to learn its weight from, so it always leaves the word to the shorter one
SHARD_TEXT_BYTES = 32 << 20
SLICE_BYTES = 4 << 20
SENT_TOGETHER = 2 << 20  # different n-grams counted in a task before they are sent
STEPS = 2048  # of stored logarithms, in one unit
FIT_TURNS = 30

_CHANCES = 10.0 ** (np.arange(1 << 16) / -STEPS)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _local(path: str) -> str:
    place = urlparse(path)
    if place.scheme not in ("", "file"):
        raise ValueError(f"the model is memory-mapped, so its folder must be mounted on every machine: {path}")
    return place.path


def _save(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to one file, complete or not at all."""
    arrays = {name: np.ascontiguousarray(a) for name, a in arrays.items()}
    head = json.dumps({name: (a.dtype.str, len(a)) for name, a in arrays.items()}).encode()
    os.makedirs(os.path.dirname(path), exist_ok=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with open(draft, "wb") as file:
        file.write(len(head).to_bytes(8, "little") + head + bytes(-len(head) % 8))
        for a in arrays.values():
            file.write(a.tobytes() + bytes(-a.nbytes % 8))
    os.replace(draft, path)


@lru_cache(4096)
def _load(path: str) -> dict[str, np.ndarray]:
    data = np.memmap(path, np.uint8, "r").view(np.ndarray)
    size = int(data[:8].view(np.uint64)[0])
    at, arrays = 8 + size + -size % 8, {}
    for name, (dtype, n) in json.loads(data[8:8 + size].tobytes()).items():
        width = n * np.dtype(dtype).itemsize
        arrays[name] = data[at:at + width].view(dtype)
        at += width + -width % 8
    return arrays


def spread(keys: np.ndarray, bits: int) -> np.ndarray:
    """Permute the numbers below 2 ** bits, so that the successors of a frequent context lie far apart."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    keys = keys * _FACTOR & mask
    return (keys ^ keys >> half) * _FACTOR & mask


def gather(keys: np.ndarray, bits: int) -> np.ndarray:
    """Undo `spread`."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    keys = keys * _INVERSE & mask
    return (keys ^ keys >> half) * _INVERSE & mask


@dataclass
class NgramTrie:
    """Where the model's files lie, and how many n-grams each shard of each level holds."""

    path: str
    shard_bits: int  # the first bits of a key name its shard
    tokens: int = 0
    levels: list[np.ndarray] = field(default_factory=list)  # first index of every shard, and the end

    @property
    def words(self) -> int:
        return int(self.levels[0][-1])

    @property
    def shards(self) -> int:
        return 1 << self.shard_bits

    def key_bits(self, level: int) -> int:
        bits = 64 if level == 1 else max((int(self.levels[level - 2][-1]) * (self.words + 1)).bit_length(), self.shard_bits + 1)
        if bits > 64:
            raise OverflowError("too many contexts for 64-bit keys")
        return bits

    def shard_path(self, level: int, shard: int) -> str:
        return f"{self.path}/level-{level}/{shard}.bin"

    def split(self, level: int, keys: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Each shard with keys among these ascending ones, where they are and their bits within the shard."""
        width = self.key_bits(level) - self.shard_bits
        bounds = np.searchsorted(keys >> np.uint64(width - 1) >> np.uint64(1), np.arange(self.shards + 1, dtype=np.uint64))
        for s in np.flatnonzero(np.diff(bounds)):
            mine = slice(bounds[s], bounds[s + 1])
            yield int(s), mine, keys[mine] & np.uint64((1 << width) - 1)

    def _parts(self, level: int, keys: np.ndarray) -> Iterator[tuple[slice, int, dict[str, np.ndarray], np.ndarray]]:
        for s, mine, inner in self.split(level, keys):
            part = _load(self.shard_path(level, s))
            yield mine, int(self.levels[level - 1][s]), part, succinct.find(part, inner)

    def counts(self, level: int, places: np.ndarray) -> np.ndarray:
        """How often each of these n-grams occurred; 0 for those too rare to be contexts."""
        first, which = distinct(places)
        places, bounds, out = places[first], self.levels[level - 1], np.zeros(len(first), np.int64)
        cuts = np.searchsorted(places, bounds)
        for s in np.flatnonzero(np.diff(cuts)):
            mine = slice(cuts[s], cuts[s + 1])
            out[mine] = self._times(level, _load(self.shard_path(level, s)), places[mine] - bounds[s])
        return out[which]

    @staticmethod
    def _times(level: int, part: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
        if level == 1 or not len(part["context"]):
            return part["count"][at] if level == 1 else np.zeros(len(at), np.int64)
        row = np.minimum(np.searchsorted(part["context"], at.astype(np.uint32)), len(part["context"]) - 1)
        return np.where(part["context"][row] == at, part["count"][row], 0)

    def find_words(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each of these ascending word hashes; an unknown word has the number after the last and no count."""
        number, count = np.full(len(keys), self.words), np.zeros(len(keys), np.int64)
        for mine, first, part, at in self._parts(1, keys):
            known = at >= 0
            number[mine] = np.where(known, first + at, self.words)
            count[mine][known] = part["count"][at[known]]
        return number, count

    def walk(self, sequence: np.ndarray, begins: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its word number and count, its n-gram's place (-1: none) and count, and its probability."""
        first, which = distinct(sequence)
        number, count = (x[which] for x in self.find_words(sequence[first]))
        chance = (count + 1) / (self.tokens + self.words + 1)
        place, times = np.where(count > 0, number, -1), count.astype(float)
        for level in range(2, order + 1):
            token, keys, context = self.keys(level, number, place, times, begins)
            place, times = np.full(len(sequence), -1), np.zeros(len(sequence))
            first, which = distinct(keys)
            at, seen, own, weight = np.full(len(first), -1), np.zeros(len(first)), np.zeros(len(first)), np.ones(len(first))
            bucket = np.log2(context[first]).astype(np.int64)
            for mine, start, part, found in self._parts(level, keys[first]):
                known = found >= 0
                at[mine][known] = start + found[known]
                seen[mine][known] = self._times(level, part, found[known])
                own[mine][known] = _CHANCES[part["chance"][found[known]]]
                weight[mine] = part["weight"][bucket[mine]]
            place[token], times[token] = at[which], seen[which]
            chance[token] = np.where(at[which] >= 0, own[which], weight[which] * chance[token])
        return number, count, place, times, chance

    def keys(self, level: int, number: np.ndarray, place: np.ndarray, times: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tokens whose context has successors, their keys on this level and their contexts' counts."""
        ready = np.zeros(len(number), bool)
        ready[1:] = (place[:-1] >= 0) & (times[:-1] >= MIN_CONTEXT)
        ready[begins] = False
        token = np.flatnonzero(ready)
        keys = place[token - 1].astype(np.uint64) * np.uint64(self.words + 1) + number[token].astype(np.uint64)
        return token, spread(keys, self.key_bits(level)), times[token - 1]


def _sequence(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each between two ends, and where each text begins."""
    starts, ends, owner = batch.words()
    sizes = np.bincount(owner, minlength=batch.size) + 2
    sequence = np.full(int(sizes.sum()), END)
    sequence[np.arange(len(owner)) + 2 * owner + 1] = batch.hashes(starts, ends)
    return sequence, np.cumsum(sizes) - sizes


def _pack(keys: np.ndarray, n: np.ndarray, lower: np.ndarray) -> bytes:
    """Compress ascending keys, as differences, with their numbers, byte by byte."""
    planes = b"".join(x.view(np.uint8).reshape(len(keys), -1).T.tobytes() for x in (np.diff(keys, prepend=np.uint64(0)), n, lower))
    return len(keys).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = memoryview(block.as_buffer())
    n, widths = int.from_bytes(data[:8], "little"), (8, 4, 2)
    planes = np.frombuffer(pa.decompress(data[8:], n * sum(widths), "zstd"), np.uint8).reshape(sum(widths), n)
    keys, times, lower = (np.ascontiguousarray(planes[i:i + w].T).view(f"u{w}").ravel() for i, w in zip((0, 8, 12), widths, strict=True))
    return np.cumsum(keys, dtype=np.uint64), times, lower


def _add_up(counted: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry for each key, in ascending order, with its total and its shorter probability."""
    keys, n, lower = (np.concatenate(x) for x in zip(*counted, strict=True))
    first, which = distinct(keys)
    return keys[first], np.bincount(which, n, len(first)), lower[first]


def _count(trie: NgramTrie, level: int):
    """Packed counts of the n-grams of many texts for each shard; from level 3 on with their shorter probabilities."""
    def send(counted: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, n, lower = _add_up(counted)
        rows = [(s, _pack(inner, n[mine].astype(np.uint32), lower[mine])) for s, mine, inner in trie.split(level, keys)]
        return pa.RecordBatch.from_arrays([pa.array([s for s, _ in rows], pa.int32()), pa.array([data for _, data in rows], pa.binary())], ["shard", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, size = [], 0
        for part in small_batches(batches, limit=SLICE_BYTES):
            sequence, begins = _sequence(TextBatch(part.column(0), lower=True))
            lower = None
            if level == 1:
                keys = np.delete(sequence, begins)
            else:
                number, _, place, times, chance = trie.walk(sequence, begins, level - 1)
                token, keys, _ = trie.keys(level, number, place, times, begins)
                lower = _rounded(chance[token]) if level > 2 else None
            first, which = distinct(keys)
            counted.append((keys[first], np.bincount(which, minlength=len(first)).astype(np.uint32), np.zeros(len(first), np.uint16) if lower is None else lower[first]))
            size += len(first)
            if size >= SENT_TOGETHER:
                yield send(counted)
                counted, size = [], 0
        if size:
            yield send(counted)
    return run


def _rounded(chance: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(chance) * STEPS), 65535).astype(np.uint16)


def fit_weights(n: np.ndarray, context: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """The shorter context's weight for contexts of 2 ** i to 2 ** (i + 1) occurrences.

    Expectation maximisation over all occurrences, each judged by the counts of the others.
    """
    bucket = np.log2(context).astype(np.int64)
    total = np.bincount(bucket, n, 64)
    own = (n - 1) / (context - 1)
    weight = np.full(64, 0.5)
    for _ in range(FIT_TURNS):
        share = weight[bucket] * lower
        weight = np.bincount(bucket, n * share / (share + (1 - weight[bucket]) * own), 64) / np.maximum(total, 1)
        weight = np.where(total > 0, np.clip(weight, 0.001, 0.999), 1.0)
    return weight


def _narrow(n: np.ndarray) -> np.ndarray:
    return n.astype(np.min_scalar_type(n.max(initial=0)))


def _merge(trie: NgramTrie, level: int, order: int):
    """Add up a shard's counts and write its file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {}
        for batch in batches:
            for shard, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                blocks.setdefault(shard, []).append(_unpack(counts))
        bits = trie.key_bits(level)
        for shard in list(blocks):
            inner, n, lower = _add_up(blocks.pop(shard))
            n, width = n.astype(np.int64), bits - trie.shard_bits
            arrays = succinct.encode(inner, width)
            if level == 1:
                arrays["count"] = _narrow(n)
            else:
                keys = gather(inner | np.uint64((shard << width) % (1 << 64)), bits)
                context = trie.counts(level - 1, (keys // np.uint64(trie.words + 1)).astype(np.int64))
                lower = _CHANCES[lower] if level > 2 else (trie.counts(1, (keys % np.uint64(trie.words + 1)).astype(np.int64)) + 1) / (trie.tokens + trie.words + 1)
                weight = fit_weights(n, context, lower)
                mine = weight[np.log2(context).astype(np.int64)]
                often = np.flatnonzero(n >= MIN_CONTEXT) if level < order else np.zeros(0, np.int64)
                arrays |= {"weight": weight, "chance": _rounded((1 - mine) * n / context + mine * lower), "context": often.astype(np.uint32), "count": _narrow(n[often])}
            _save(trie.shard_path(level, shard), arrays)
            yield pa.RecordBatch.from_pydict({"shard": [shard], "size": [len(n)], "total": [int(n.sum())]})
    return run


def train_model(docs: DataFrame, order: int = 3, path: str | None = None) -> NgramTrie:
    """Learn from all texts of `docs`; the files go to `path` or a fresh folder in the shared one.

    A-Z count as a-z, and words are what white space separates. A null or empty text has its end only.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    trie = NgramTrie(_local(path or new_run_dir(spark, "language-model")), (size // SHARD_TEXT_BYTES).bit_length())
    for level in range(1, order + 1):
        counted = texts.mapInArrow(_count(trie, level), "shard int, counts binary").repartitionById(trie.shards, "shard")
        done = {r["shard"]: r for r in counted.mapInArrow(_merge(trie, level, order), "shard long, size long, total long").collect()}  # one row for each shard
        for shard in set(range(trie.shards)) - set(done):
            _save(trie.shard_path(level, shard), succinct.encode(np.zeros(0, np.uint64), 64) | {"count": np.zeros(0, np.int64), "context": np.zeros(0, np.uint32), "chance": np.zeros(0, np.uint16), "weight": np.ones(64)})
        trie.levels.append(np.cumsum([0] + [done[s]["size"] if s in done else 0 for s in range(trie.shards)]))
        if level == 1:
            trie.tokens = sum(r["total"] for r in done.values())
    return trie


def score_texts(docs: DataFrame, trie: NgramTrie, keep: list[Column] = ()) -> DataFrame:
    """One row per document: doc_id, the columns of `keep`, n_tokens, n_known, base_score and score.

    Scores are log10 probabilities of the whole text with its end, by single words with one added to every
    count and by the model. A null or empty text has one token, its end. An empty table gives no rows.
    """
    rows = docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id"), *keep)
    kept = rows.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches, limit=SLICE_BYTES):
            batch = TextBatch(part.column(0), lower=True)
            sequence, begins = _sequence(batch)
            _, count, _, _, chance = trie.walk(sequence, begins, len(trie.levels))
            base = np.log10((count + 1) / (trie.tokens + trie.words + 1))
            known, score = (count > 0).astype(np.int64), np.log10(chance)
            for values in (base, known, score):
                values[begins] = 0
            sizes = np.diff(np.append(begins, len(sequence))) - 1
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(sizes), *(pa.array(np.add.reduceat(v, begins)) for v in (known, base, score))],
                                             [*part.schema.names[1:], "n_tokens", "n_known", "base_score", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return rows.mapInArrow(run, f"{schema}, n_tokens long, n_known long, base_score double, score double")
