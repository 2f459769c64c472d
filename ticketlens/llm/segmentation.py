"""Sampled SentencePiece segmentations: the top k of a Gumbel-perturbed lattice, without repeats.

All ways to cut a text into pieces of a vocabulary form a lattice. Adding independent Gumbel noise to the
log-probability of every segmentation and taking the k largest samples k different ones without
replacement (W. Kool et al., "Stochastic Beams and Where to Find Them", 2019). They are found by A*
search (C. Maddison et al., "A* Sampling", 2014): the first one splits the rest of the space into the
parts that leave it at each piece; the largest perturbed value of a part follows from its probability
alone, so only the best part is opened, again and again.

Pieces never cross the start of a word, so each different word's lattice is built once for a batch.
The noise is drawn from the row key: reruns and other partitions give the same segmentations.
Decoding any of them gives back the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.textbytes import TextBatch, distinct, mix, small_batches

SCHEMA = "doc_id long, segmentations array<struct<ids: binary, log_prob: double, inclusion: double>>"
BYTE_RANK = 100_000  # a byte piece is as likely as a piece of this rank
TABLE_BITS = 20
SLICE_BYTES = 3 << 19  # larger slices repeat more of their words


class Vocabulary:
    """The pieces of a SentencePiece model file, found by hash.

    A byte-pair model ranks its pieces and has no probabilities; by Zipf's law, a piece counts as likely as
    the inverse of its rank. Characters without a piece of their own become byte pieces.
    """

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(reader.vocab_size()) if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i))]
        self.pieces = [reader.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.bytes = np.array([reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.text = {**dict(zip(ids, self.pieces, strict=True)), **{int(i): bytes([b]) for b, i in enumerate(self.bytes)}}
        # Every beginning of a piece has an entry, so a search stops where no piece goes on.
        starts = sorted({p[:n] for p in self.pieces for n in range(1, len(p) + 1)})
        batch = TextBatch(pa.array(starts, pa.binary()).view(pa.string()))
        hashes = batch.hashes(batch.offsets[:-1], batch.offsets[1:])
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], ~np.uint64(0))
        place = {p: i for i, p in enumerate(self.pieces)}
        which = np.array([place.get(starts[i], -1) for i in order] + [-1])
        ranks = np.argsort(np.argsort([-reader.get_score(i) for i in ids], kind="stable"), kind="stable")
        self.ids = np.where(which >= 0, np.array(ids)[which], -1)
        self.logs = -np.log(ranks[which] + 2.0)
        self.longest = max(map(len, self.pieces))
        self.first = np.searchsorted(self.hashes, np.arange(1 << TABLE_BITS, dtype=np.uint64) << np.uint64(64 - TABLE_BITS))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the beginnings of pieces, or -1."""
        at = self.first[(hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        for _ in range(8):  # pieces whose hashes share their first bits
            later = np.flatnonzero(self.hashes[at] < hashes)
            if not len(later):
                break
            at[later] += 1
        return np.where(self.hashes[at] == hashes, at, -1)

    def decode(self, ids: bytes) -> str:
        return b"".join(self.text[i] for i in np.frombuffer(ids, "<u2").tolist()).decode()


class Lattice:
    """The segmentations of many words. A word of n bytes has n + 1 nodes; edges are sorted by node."""

    def __init__(self, words: TextBatch, vocabulary: Vocabulary):
        ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
        ends = ends.astype(np.int32)  # a batch is far below 2 GB
        place = np.arange(len(words.data), dtype=np.int32)
        shift = np.repeat(np.arange(words.size, dtype=np.int32), np.diff(words.offsets))
        lead = (words.data & 0xC0) != 0x80
        starts, stops, found = [], [], []
        at = place[lead]
        single = np.zeros(len(place) + 1, bool)
        width = np.where(words.data >= 0xF0, 4, np.where(words.data >= 0xE0, 3, np.where(words.data >= 0xC0, 2, 1)))
        for length in range(1, vocabulary.longest + 1):
            at = at[at + length <= ends[at]]
            if not len(at):
                break
            piece = vocabulary.find(words.hashes(at, at + length))
            at, piece = at[piece >= 0], piece[piece >= 0]
            hit = vocabulary.ids[piece] >= 0
            starts.append(at[hit])
            stops.append(at[hit] + length)
            found.append(piece[hit])
            if length <= 4:
                single[at[hit & (width[at] == length)]] = True
        character = np.cumsum(lead) - 1
        raw = np.flatnonzero(~single[place[lead]][character]).astype(np.int32) if len(place) else place
        start, stop = np.concatenate([*starts, raw]), np.concatenate([*stops, raw + 1])
        piece = np.concatenate([*found, np.full(len(raw), -1)]).astype(np.int32)
        order = np.argsort(start, kind="stable")
        start, stop, piece = start[order], stop[order], piece[order]
        self.ids = np.where(piece >= 0, vocabulary.ids[piece], vocabulary.bytes[words.data[start]]).astype(np.uint16)
        log = np.where(piece >= 0, vocabulary.logs[piece], -np.log(BYTE_RANK))
        self.start, self.stop = start + shift[start], stop + shift[start]
        self.begin, self.end = words.offsets[:-1] + np.arange(words.size), words.offsets[1:] + np.arange(words.size)

        # From the ends of words backwards: the log-probability of all ways to go on from a node.
        ahead = np.zeros(len(place) + words.size + 1)
        left = ends[start] - start
        order = np.argsort(left.astype(np.int16) if left.max(initial=0) < 1 << 15 else left, kind="stable")  # small numbers sort by radix
        bounds = np.flatnonzero(np.diff(left[order], prepend=-1))
        for a, b in zip(bounds, [*bounds[1:], len(order)][:len(bounds)], strict=True):
            edges = order[a:b]
            nodes = self.start[edges]
            groups = np.flatnonzero(np.diff(nodes, prepend=-1))
            ahead[nodes[groups]] = np.logaddexp.reduceat(log[edges] + ahead[self.stop[edges]], groups)
        self.is_last = stop == ends[start]
        self.log = np.minimum(log + ahead[self.stop] - ahead[self.start], 0.0)  # given the edge's start
        self.rest = _rest(self.log)
        chance = np.cumsum(np.exp(self.log))
        self.first = np.searchsorted(self.start, np.arange(len(ahead) + 1))
        self.before = np.concatenate(([0.0], chance))

    def draw(self, nodes: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An edge from each node, by its probability."""
        low, high = self.first[nodes], self.first[nodes + 1]
        total = self.before[low] + chance * (self.before[high] - self.before[low])
        edge = high - 1  # the longest piece, mostly the likeliest
        going = np.flatnonzero((edge > low) & (self.before[edge] > total))
        while len(going):
            edge[going] -= 1
            at = edge[going]
            going = going[(at > low[going]) & (self.before[at] > total[going])]
        return edge

    def walk(self, nodes: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A sampled path from each node to its word's end: all edges in order, and each path's length."""
        going, steps, counts = np.flatnonzero(nodes < ends), [], np.zeros(len(nodes), np.int64)
        nodes = nodes[going]
        while len(going):
            seed = mix(seeds[going] + np.uint64(len(steps) + 1))
            edge = self.draw(nodes, (seed >> np.uint64(11)) / 2.0**53)
            steps.append((going, edge))
            counts[going] += 1
            nodes = self.stop[edge]
            more = nodes < ends[going]
            going, nodes = going[more], nodes[more]
        begin = np.cumsum(counts) - counts
        path = np.zeros(int(counts.sum()), np.int64)
        for i, (which, edge) in enumerate(steps):
            path[begin[which] + i] = edge
        return path, counts


def _gumbel(seeds: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((mix(seeds) >> np.uint64(11)) + 0.5) / 2.0**53))


def _below(limit: np.ndarray, log_mass: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The largest perturbed value of parts with these log-probabilities, given that it is below `limit`."""
    waits = -np.log(((mix(seeds) >> np.uint64(11)) + 0.5) / 2.0**53)  # exp(-x) of Gumbel numbers x
    with np.errstate(over="ignore"):
        return -np.log(np.exp(-limit) + waits * np.exp(-log_mass))


def _rest(log: np.ndarray) -> np.ndarray:
    """log(1 - exp(log)), minus infinity where nothing is left."""
    with np.errstate(divide="ignore"):
        rest = -np.expm1(log)
        return np.log(np.where(rest > 1e-12, rest, 0.0))


class Search:
    """The search for one text's segmentations; `words` are its words' numbers in the lattice.

    Each found path leaves the parts of the space that part from it at one of its pieces. `barred` are
    the edges that earlier paths took where this path left them.
    """

    def __init__(self, lattice: Lattice, words: np.ndarray, seed: int):
        self.lattice, self.words, self.seed = lattice, words, seed & (1 << 64) - 1
        self.value = float(_gumbel(self.seeds(2, 1))[0])
        self.found, self.parts = [], []
        self.head, self.barred, self.word = np.zeros(0, np.int64), [], 0
        self.nodes = lattice.begin[words]

    def seeds(self, salt: int, n: int) -> np.ndarray:
        return mix(np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((self.seed + salt * 0xD1B54A32D192ED03) & (1 << 64) - 1))

    def add(self, tail: np.ndarray) -> None:
        """Complete the present path and find the best part that is left."""
        lattice, left_at = self.lattice, max(len(self.head) - 1, 0)
        path = np.concatenate((self.head, tail))
        logs = lattice.log[path]
        before = np.concatenate(([0.0], np.cumsum(logs)))
        self.found.append((path, float(before[-1])))
        rest = lattice.rest[path]
        if self.barred:  # several ways have left the lattice at this node
            gone = sum(np.exp(lattice.log[e]) for e in [*self.barred, path[left_at]])
            rest[left_at] = np.log(1 - gone) if gone < 1 - 1e-12 else -np.inf
        values = _below(self.value, before[:-1] + rest, self.seeds(3 * len(self.found), len(path)))
        values[:left_at] = -np.inf  # these parts belong to the path that this one left
        self.parts.append((values, path, self.barred, left_at))
        self.best = max(range(len(self.parts)), key=lambda i: self.parts[i][0].max(initial=-np.inf))
        self.value = float(self.parts[self.best][0].max(initial=-np.inf))

    def turn(self) -> None:
        """Leave an earlier path where the best part begins; `nodes` are where words go on from there."""
        lattice = self.lattice
        values, old, barred, left_at = self.parts[self.best]
        at = int(values.argmax())
        values[at] = -np.inf
        self.barred = [*(barred if at == left_at else []), int(old[at])]
        node = lattice.start[old[at]]
        edges = np.setdiff1d(np.arange(lattice.first[node], lattice.first[node + 1]), self.barred)
        weights = np.cumsum(np.exp(lattice.log[edges]))
        chance = (int(self.seeds(3 * len(self.found) + 1, 1)[0]) >> 11) / 2.0**53
        taken = edges[min(np.searchsorted(weights, chance * weights[-1], "right"), len(edges) - 1)]
        self.word = int(np.count_nonzero(lattice.is_last[old[:at]]))
        self.head = np.append(old[:at], taken)
        self.nodes = np.append(lattice.stop[taken], lattice.begin[self.words[self.word + 1:]])

    def results(self) -> list[tuple[np.ndarray, float, float]]:
        """(piece ids, log-probability, inclusion probability) of each segmentation, best value first."""
        chance = lambda log: 1.0 if self.value == -np.inf else float(-np.expm1(-np.exp(min(log - self.value, 700.0))))
        return [(self.lattice.ids[path], log, chance(log)) for path, log in self.found]


def sample(lattice: Lattice, texts: list[np.ndarray], seeds: list[int], k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to k different segmentations of each text; all texts take their steps together."""
    searches = [Search(lattice, words, seed) for words, seed in zip(texts, seeds, strict=True)]
    going = searches
    for turn in range(k):
        if turn:
            going = [s for s in going if s.value > -np.inf]
            for search in going:
                search.turn()
        if not going:
            break
        nodes = np.concatenate([s.nodes for s in going])
        ends = lattice.end[np.concatenate([s.words[s.word:] for s in going])]
        path, counts = lattice.walk(nodes, ends, np.concatenate([s.seeds(3 * turn + 2, len(s.nodes)) for s in going]))
        stops = np.concatenate(([0], np.cumsum(counts)))[np.cumsum([0, *(len(s.nodes) for s in going)])]
        for search, a, b in zip(going, stops[:-1], stops[1:], strict=True):
            search.add(path[a:b])
    return [s.results() for s in searches]


def _units(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Borders of words, each with the spaces before it; a newline stands alone."""
    data = batch.data
    border = np.zeros(len(data) + 1, bool)
    space, line = data == 32, np.flatnonzero(data == 10)
    border[:-1] = space
    border[1:-1] &= ~space[:-1]
    border[line], border[line + 1], border[batch.offsets] = True, True, True
    cuts = np.flatnonzero(border)
    return cuts, np.searchsorted(cuts, batch.offsets)


_vocabularies: dict[int, Vocabulary] = {}


def sample_segmentations(docs: DataFrame, model: bytes, k: int = 2, seed: int = 1) -> DataFrame:
    """One row per document: doc_id and up to `k` different segmentations of its text.

    `model` is the content of a SentencePiece model file with at most 65,536 pieces. `ids` holds little-endian
    16-bit piece ids (Vocabulary.decode gives the text), `inclusion` the probability that a segmentation is
    among the k. A null text counts as empty and has one segmentation, without pieces. Repeated rows
    get equal results; a null id counts as -1 for the noise. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabularies.get(hash(shared.value)) or _vocabularies.setdefault(hash(shared.value), Vocabulary(shared.value))
        for rows in small_batches(batches, limit=SLICE_BYTES):
            batch = TextBatch(rows.column(1))
            cuts, bounds = _units(batch)
            first, which = distinct(batch.hashes(cuts[:-1], cuts[1:]))
            raw = batch.data.tobytes()
            words = [raw[a:b] for a, b in zip(cuts[first].tolist(), cuts[first + 1].tolist(), strict=True)]
            lattice = Lattice(TextBatch(pa.array(words, pa.binary()).cast(pa.string())), vocabulary)
            ids, logs, chances, sizes = [], [], [], [0]
            keys = [seed * 0x9E3779B97F4A7C15 + doc * 0xBF58476D1CE4E5B9 for doc in rows.column(0).fill_null(-1).to_pylist()]
            for found in sample(lattice, [which[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], keys, k):
                ids += [x.astype("<u2").tobytes() for x, _, _ in found]
                logs += [x for _, x, _ in found]
                chances += [x for _, _, x in found]
                sizes.append(len(ids))
            each = pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(logs, pa.float64()), pa.array(chances, pa.float64())], ["ids", "log_prob", "inclusion"])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), each)], ["doc_id", "segmentations"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
