"""Line-first cleaning: judge every line, drop those that fail, then judge what is left of the text.

A line fails when it is navigation (short items between separators), boilerplate (licence and site
notices), symbol clutter, shouting, stuttered words, or a repeat of an earlier line. Lines of prose
pass. A document is rejected when the lines that went held too much of its text. Two document rules come first: too few words, and too many words in repeated eight-word runs.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.textbytes import _IS_SPACE, TextBatch, mix, small_batches, windows

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST_SHARE = 0.6
REPEAT_RUN = 8
NOTICE_WORDS = 20  # a line with fewer is a notice by a single phrase
NOTICE_SHARE = 0.1  # of a longer line's letters, in such phrases

# Lower-case phrases that mark a line as a notice about the page or its licence, if it is short or full of them.
BOILERPLATE = (
    b"all rights reserved", b"licensed under", b"is licensed", b"released under the", b"terms of use",
    b"privacy policy", b"cookie", b"subscribe to our", b"sign up for", b"click here", b"javascript",
)
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[list(b"|>")] = True
_CLUTTER = np.zeros(256, bool)
_CLUTTER[list(b"#*$%&|<>{}[]\\~^=_!")] = True

# 2 for capitals, 1 for other letters, 3 for marks that divide prose, by code point; the last entry stands for the ideographs beyond.
_KINDS = np.array([{"Lu": 2, "Po": 3}.get(c, int(c[0] == "L")) for c in map(unicodedata.category, map(chr, range(0x20000)))] + [1], np.uint8)
_KINDS[[i for i in range(128) if _KINDS[i] == 3 and chr(i) not in ".,!?:;"]] = 0

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, lost_share double"


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the values that occur more than once, and of those that repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    either = later.copy()
    either[order[:-1]] |= same
    return either, later


def _salted(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))


def _character_kinds(data: np.ndarray) -> np.ndarray:
    """For the first byte of every UTF-8 character: 2 for a capital, 1 for another letter, 3 for a mark, 0 for the rest."""
    kinds = np.where(data < 0x80, _KINDS[data], 0).astype(np.uint8)
    at = np.flatnonzero(data >= 0xC0)
    more = 1 + (data[at] >= 0xE0) + (data[at] >= 0xF0)  # bytes that follow
    point = data[at].astype(np.int32) & (0x3F >> more)
    for i in range(1, 4):
        point = np.where(more >= i, point << 6 | np.take(data, at + i, mode="clip") & 0x3F, point)
    kinds[at] = _KINDS[np.minimum(point, len(_KINDS) - 1)]
    return kinds


def judge(texts: pa.Array) -> tuple[dict[str, np.ndarray], TextBatch, np.ndarray]:
    """The measures of each text, the scanned batch, and a mark for every byte in a kept line."""
    batch = TextBatch(texts)
    data, size = batch.data, batch.size
    starts, ends, owner = batch.words()
    n_words = np.bincount(owner, minlength=size)
    solid = ~_IS_SPACE[data]
    word_chars = batch.per_text(solid & ((data & 0xC0) != 0x80))

    word_hashes = batch.hashes(starts, ends)
    runs, first = windows(word_hashes, owner, REPEAT_RUN)
    again, _ = _repeats(_salted(runs, owner[first]))
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + REPEAT_RUN, -1)
    n_repeat = np.bincount(owner[np.cumsum(cover)[:-1] > 0], minlength=size)

    line_start, line_end, line_owner = batch.lines()
    in_line = lambda mask: (s := np.concatenate(([0], np.cumsum(mask, dtype=np.int64))))[line_end] - s[line_start]
    letters, line_words = in_line(solid), np.searchsorted(starts, line_end) - np.searchsorted(starts, line_start)
    filled = np.flatnonzero(line_words > 0)
    _, later = _repeats(_salted(batch.hashes(line_start[filled], line_end[filled]), line_owner[filled]))
    repeated = np.zeros(len(line_start), bool)
    repeated[filled] = later

    kinds = _character_kinds(data)
    capitals, small = in_line(kinds == 2), in_line(kinds == 1)
    separators, clutter = in_line(_SEPARATORS[data]), in_line(_CLUTTER[data])
    in_phrase = np.zeros(len(data), bool)
    lowered = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8).tobytes()
    for phrase in BOILERPLATE:
        at = lowered.find(phrase)
        while at >= 0:
            line = np.searchsorted(line_start, at, "right") - 1
            if at + len(phrase) <= line_end[line]:
                in_phrase[at:at + len(phrase)] = True
            at = lowered.find(phrase, at + 1)
    phrased = in_line(in_phrase & solid)
    notice = (phrased > 0) & ((line_words < NOTICE_WORDS) | (phrased >= NOTICE_SHARE * letters))
    navigation = (separators >= 2) & (separators * 6 >= line_words)
    shouting = (capitals > 2 * small) & (line_words >= 3)
    # Prose has some punctuation: a long line without a single mark is a list of terms.
    marks = in_line(kinds == 3)
    stutters = np.searchsorted(starts[1:][word_hashes[1:] == word_hashes[:-1]], np.stack((line_start, line_end)))
    stuttering = 2 * (stutters[1] - stutters[0]) > np.maximum(line_words, 6)
    unpunctuated = (line_words >= 60) & (marks == 0)
    failed = repeated | notice | navigation | shouting | stuttering | unpunctuated | (clutter * 10 > letters)

    total = np.bincount(line_owner, letters, size)
    lost = np.bincount(line_owner, letters * failed, size) / np.maximum(total, 1)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    keep_byte = np.zeros(len(data) + 1, np.int64)
    stop = np.minimum(line_end + 1, batch.offsets[line_owner + 1])  # with its newline
    np.add.at(keep_byte, line_start[~failed], 1)
    np.add.at(keep_byte, stop[~failed], -1)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": batch.per_text(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_owner[repeated], minlength=size), "n_repeat_words": n_repeat,
        "base_failed": base_failed, "kept": ~base_failed & (lost <= MAX_LOST_SHARE), "lost_share": lost,
    }, batch, np.cumsum(keep_byte)[:-1] > 0


def _cleaned(batch: TextBatch, keep: np.ndarray) -> pa.Array:
    bounds = np.concatenate(([0], np.cumsum(batch.per_text(keep)))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(batch.size, pa.py_buffer(bounds), pa.py_buffer(batch.data[keep])).cast(pa.string())


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        measures, _, _ = judge(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, measures.values())], ["doc_id", *measures])


def measure_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its measures and the verdict `kept`.

    A null text counts as empty and is rejected for having too few words. Repeated rows and null ids
    are judged row by row; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_measured, f"doc_id long, {MEASURES}")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The accepted documents with only their good lines, in the columns of `docs`.

    `n_chars` is brought up to date where there is such a column.
    """
    columns, at = docs.columns, docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            measures, scanned, keep = judge(batch.column(at))
            arrays = [*batch.columns]
            arrays[at] = _cleaned(scanned, keep)
            yield pa.RecordBatch.from_arrays(arrays, columns).filter(pa.array(measures["kept"]))

    cleaned = docs.mapInArrow(clean, docs.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else cleaned
