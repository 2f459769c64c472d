"""Groups of spelling variants: words one edit apart, each led to the form that is far more frequent.

Comparing every two words of a vocabulary is out of the question, and so is listing every word that is
one edit away over a full alphabet. So letters are hashed to a few symbols first. Over so small an
alphabet the one-edit neighbourhood of a word is short; joined with the reduced vocabulary it finds all
pairs that may be near, and the words themselves then decide. Each pair is looked for from one side
only: from the longer word by deletion, or from the lower symbol by replacement.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.textbytes import TextBatch, distinct, small_batches
from ticketlens.session import cut_lineage

SYMBOLS = 6  # about 30 keys and 25 candidates a word; 4 symbols give 5 times the candidates, 12 twice the keys
SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def letter_runs(batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every run of A-Z, a-z and U+00C0 to U+00FF, in bytes."""
    data = batch.data
    letter = np.zeros(len(data) + 2, bool)
    wide = data == 0xC3  # the first byte of each of U+00C0 to U+00FF
    letter[1:-1] = wide | ((data | 32) - 97 < 26)
    letter[2:-1] |= wide[:-1]
    border = np.zeros(len(data) + 1, bool)
    border[batch.offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | border))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | border))
    return starts, ends, batch.text_of(starts)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[at])])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_batches(batches, limit=SLICE_BYTES):
        batch = TextBatch(part.column(0), lower=True)
        starts, ends, _ = letter_runs(batch)
        first, which = distinct(batch.hashes(starts, ends))
        yield pa.RecordBatch.from_arrays([_strings(batch.data, starts[first], ends[first]), pa.array(np.bincount(which, minlength=len(first)))], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts. Words are runs of Latin letters; only A-Z are put in lower case."""
    return docs.select(F.col("text").cast("string")).mapInArrow(_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(edits: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hash the reduced form of every word, or with `edits` every reduced form one edit away."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words = batch.column(0).to_pylist()
            points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
            size = np.array([len(w) for w in words])
            end = np.cumsum(size)
            begin = end - size
            owner = np.repeat(np.arange(len(words)), size)
            at = np.arange(len(points)) - begin[owner]
            power = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size.max(), _BASE, np.uint64))))
            symbol = (points * np.uint64(0x9E3779B1) >> np.uint64(13)) % np.uint64(SYMBOLS)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((symbol + np.uint64(1)) * power[at], dtype=np.uint64)))
            whole = sums[end] - sums[begin]
            keys, of = [whole], [np.arange(len(words))]
            if edits:
                other = np.ones(len(symbol), bool)  # deleting either of two equal neighbours is the same
                other[1:] = (symbol[1:] != symbol[:-1]) | (at[1:] == 0)
                shorter = sums[:-1] - sums[begin][owner] + (sums[end][owner] - sums[1:]) * np.uint64(_INVERSE)
                keys, of = [shorter[other]], [owner[other]]
                for step in range(1, SYMBOLS):
                    higher = symbol + np.uint64(step) < SYMBOLS
                    keys.append(whole[owner[higher]] + np.uint64(step) * power[at[higher]])
                    of.append(owner[higher])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), *(c.take(pa.array(np.concatenate(of))) for c in batch.columns)], ["key", "word", "n"])
    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, other, n of other) for every two words of `vocabulary` (word, n) that are one edit apart, both ways."""
    schema = "key long, word string, n long"
    reduced, edited = (vocabulary.select("word", "n").mapInArrow(_keys(edits), schema) for edits in (False, True))
    other = reduced.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    candidates = edited.join(other, "key").unionByName(reduced.join(other, "key").where("word < other"))
    near = candidates.where(F.levenshtein("word", "other", 1) == 1)
    return near.select(F.inline(F.array(F.struct("word", "other", F.col("other_n").alias("n")), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), "n"))))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) by following (word, form) to its end. Every turn doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if not roots.where("moved").limit(1).count():
            return roots.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per frequent word of all texts: word, form, root, n, n_near and form_n.

    Two words are near when one inserted, deleted or replaced letter turns one into the other. `form` is
    the most frequent near word (of equals the first in code-point order) if it occurs at least `ratio` times as
    often, else null; `root` is where the forms lead in the end, or the word itself. Null and empty texts have
    no words, and an empty table gives no rows. Columns other than `text` are ignored.
    """
    words = cut_lineage(count_words(docs).where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "other")).alias("best"))
    led = F.col("best.less") * -1 >= ratio * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(led, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, -F.col("best.less")).alias("form_n")), "forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
