"""Language identification by cross-parsing entropy.

For every language, a suffix automaton holds all substrings of a sample of labelled text. A text is
parsed into phrases, each the longest match with the sample from where the last phrase ended; the
language that needs the fewest phrases wins (J. Ziv and N. Merhav, "A measure of relative entropy
between individual sequences with application to universal classification", 1993).

The automata are fitted on a bounded sample and sent to every task. A text is parsed from many places at
once, so that one NumPy step advances thousands of parses by one letter, and these are joined to the one
from its first letter. The result is that of parsing it from end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.textbytes import small_batches

UNKNOWN = "und"
SAMPLE_PIECES = 200  # for each language, of SAMPLE_CHARS characters from as many documents
SAMPLE_CHARS = 200
PIECE = 256

_NOT_LETTERS = r"[^\p{L}]+"


def normalise(texts: pa.Array) -> pa.Array:
    """Lower-case letters with one space between words; null counts as empty."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), _NOT_LETTERS, " "), " ")


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings of `codes`: for each state, the next one by letter.

    State 1 is the start. Each letter adds one state and at most one copy (A. Blumer et al., 1985).
    """
    go, link, length = [{}, {}], [0, 0], [0, 0]
    last = 1
    for code in codes:
        new = len(link)
        go.append({})
        link.append(1)
        length.append(length[last] + 1)
        at = last
        while at and code not in go[at]:
            go[at][code] = new
            at = link[at]
        if at:
            target = go[at][code]
            if length[at] + 1 != length[target]:
                copy = len(link)
                go.append(dict(go[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at and go[at].get(code) == target:
                    go[at][code] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return go


class Transitions:
    """An automaton's transitions in one array, whose size does not depend on that of the alphabet.

    A state's number is the place from which its letters count. The rows of states interleave, so each
    entry names its state besides the next one. Number 0 stands for no state.
    """

    def __init__(self, go: list[dict[int, int]], letters: int):
        size = 2 * sum(map(len, go)) + len(go) + 2
        self.bits = size.bit_length()
        taken, used, number = bytearray(size + letters), bytearray(size), [0] * len(go)
        used[0] = place = 1
        for state in sorted(range(1, len(go)), key=lambda x: -len(go[x])):
            while used[place] or any(taken[place + code] for code in go[state]):
                place = (place + 1) % size
            number[state], used[place] = place, 1
            for code in go[state]:
                taken[place + code] = 1
        self.table = np.zeros(size + letters, np.int64)
        for state, to in enumerate(go):
            for code, target in to.items():
                self.table[number[state] + code] = number[state] << self.bits | number[target]
        self.first = np.zeros(letters, np.int64)
        self.first[list(go[1])] = [number[x] for x in go[1].values()]

    def follow(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The next states, 0 where there is none."""
        entry = self.table[state + letter] ^ state << self.bits
        return entry * (entry >> self.bits == 0)


def _parse(go: Transitions, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Phrases from each `start`, one for every PIECE letters of a text, to the `end` of that text.

    All pieces are parsed side by side. Where a phrase begins decides all that follow, so each parse goes on
    behind its piece until it begins a phrase where a later piece's parse did, and takes over the rest of that one's.
    """
    length = np.minimum(end - start, PIECE)
    order = np.argsort(-length, kind="stable")  # pieces that end drop off the end
    running = np.searchsorted(-length[order], -np.arange(PIECE), "left")
    column = np.argsort(order)
    first, state, count = start[order], np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    begun = np.zeros((PIECE, len(start)), bool)
    for step, n in enumerate(running):
        letter = codes[first[:n] + step]
        to = go.follow(state[:n], letter)
        begins = np.flatnonzero(np.equal(to, 0, out=begun[step, :n]))  # a new phrase begins with this letter
        count[begins] += 1
        to[begins] = go.first[letter[begins]]
        state[:n] = to
    state, count = state[column], count[column]
    joined, skipped = np.full(len(start), -1), np.zeros(len(start), np.int64)
    open_, step = np.flatnonzero(start + PIECE < end), PIECE
    while len(open_):
        ahead, offset = divmod(step, PIECE)
        letter = codes[start[open_] + step]
        to = go.follow(state[open_], letter)
        begins = np.flatnonzero(to == 0)
        to[begins] = go.first[letter[begins]]
        state[open_] = to
        there = column[open_[begins] + ahead]
        met = begun[offset, there]
        count[open_[begins[~met]]] += 1
        joined[open_[begins[met]]] = open_[begins[met]] + ahead
        skipped[open_[begins[met]]] = begun[:offset, there[met]].sum(0)
        step += 1
        goes_on = start[open_] + step < end[open_]
        goes_on[begins[met]] = False
        open_ = open_[goes_on]
    total, joined, skipped = count.tolist(), joined.tolist(), skipped.tolist()
    for k in range(len(total) - 1, -1, -1):
        if joined[k] >= 0:
            total[k] += total[joined[k]] - skipped[k]
    return np.array(total, np.int64)


class LanguageModel:
    """Suffix automata by language. `samples` maps each language to a few pieces of its text."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        texts = [" ".join(normalise(pa.array(samples[x], pa.string())).to_pylist()) for x in self.languages]
        self.letters = np.unique(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32))
        self.automata = [Transitions(suffix_automaton(self._codes(x).tolist()), len(self.letters) + 1) for x in texts]

    def _codes(self, text: str) -> np.ndarray:
        """Letters as 1 and up, 0 for those in no sample, which match nothing."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if not len(self.letters):
            return np.zeros(len(points), np.int64)
        at = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[at] == points, at + 1, 0)

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language, and its normalised length."""
        plain = normalise(texts)
        sizes = pc.utf8_length(plain).to_numpy(zero_copy_only=False).astype(np.int64)
        codes = self._codes("".join(plain.to_pylist()))
        pieces = -(-sizes // PIECE)
        first_piece, text_end = np.cumsum(pieces) - pieces, np.cumsum(sizes)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        start = (text_end - sizes)[owner] + (np.arange(len(owner)) - first_piece[owner]) * PIECE
        result = np.zeros((len(sizes), len(self.languages)), np.int64)
        has_text = sizes > 0
        for i, go in enumerate(self.automata):
            result[has_text, i] = _parse(go, codes, start, text_end[owner])[first_piece[has_text]]
        return result, sizes

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1: its share of the fit of all languages."""
        counts, sizes = self.phrases(texts)
        if not self.languages:
            return [UNKNOWN] * len(sizes), np.zeros(len(sizes))
        rate = (counts + 1) / np.maximum(sizes, 1)[:, None]  # phrases per letter
        best = rate.argmin(1)
        fit = (rate.min(1, keepdims=True) / rate) ** 4
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, sizes, strict=True)], np.where(sizes > 0, 1 / fit.sum(1), 0.0)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """A model from the rows of `labelled` (text, lang); rows without either are ignored.

    It uses one piece each of SAMPLE_PIECES documents for a language: those whose text hashes lowest,
    which does not depend on the order of rows, and takes copies once.
    """
    text = F.col("text").cast("string")
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.xxhash64(text).alias("h"), text.alias("text")).where("lang is not null and text rlike '\\\\p{L}'")
    begin = (F.pmod(F.xxhash64("h"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1).cast("int")
    pieces = rows.select("lang", "h", F.substring(F.col("text"), begin, F.lit(SAMPLE_CHARS)).alias("piece"))
    slots = pieces.groupBy("lang", F.pmod("h", F.lit(SAMPLE_PIECES)).alias("slot")).agg(F.min(F.struct("h", "piece")).alias("least"))
    samples: dict[str, list[str]] = {}
    for row in slots.orderBy("lang", "slot").select("lang", "least.piece").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["piece"])
    return LanguageModel(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str | Column] = ()) -> DataFrame:
    """One row per document: doc_id, the columns in `keep`, lang_pred and score.

    Null texts and texts without a letter are `und` with a score of 0. Only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long"), *keep, F.col("text").cast("string"))
    schema = rows.drop("text").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            languages, scores = shared.value.predict(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(languages, pa.string()), pa.array(scores)], schema.names)

    return rows.mapInArrow(run, schema)
