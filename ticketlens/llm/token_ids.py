"""Token ids of whole batches, encoding every different word once.

A byte-pair vocabulary never joins bytes across the borders that its split pattern sets, and those
borders fall at white space, so a word with the space before it has the same tokens everywhere. Only
where white space outside ASCII touches a word may the split differ from encoding the whole text; the
tokens still decode to it.
"""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

from ticketlens.llm.textbytes import _IS_SPACE, TextBatch, distinct

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 4 << 20  # larger slices repeat more of their words

_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes with the ranks of a .tiktoken file; the id after the last rank ends a text."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.coder = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.end = max(table.values()) + 1
        self.token_bytes = np.ones(self.end + 1, np.int64)
        for token, rank in table.items():
            self.token_bytes[rank] = len(token)

    @classmethod
    def shared(cls, ranks: bytes) -> WordEncoder:
        """One encoder for each vocabulary and worker process."""
        key = hash(ranks)
        if key not in _encoders:
            _encoders[key] = cls(ranks)
        return _encoders[key]

    def _tokens_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in one array, and for each word where they start and how many it has.

        Words that start with a space are encoded in one call: the split pattern parts them there.
        """
        raw = data.tobytes()
        spaced = (data[starts] == 32) & (ends - starts > 1)
        spaced[spaced] = ~_IS_SPACE[data[starts[spaced] + 1]]
        joined = b"".join([raw[a:b] for a, b in zip(starts[spaced].tolist(), ends[spaced].tolist(), strict=True)])
        tokens = np.array(self.coder.encode_ordinary(joined.decode()), np.uint16)
        stops = np.searchsorted(np.cumsum(self.token_bytes[tokens]), np.cumsum((ends - starts)[spaced])) + 1
        others = [self.coder.encode_ordinary(raw[a:b].decode()) for a, b in zip(starts[~spaced].tolist(), ends[~spaced].tolist(), strict=True)]
        places = np.zeros((2, len(starts)), np.int64)
        places[1, spaced], places[1, ~spaced] = np.diff(stops, prepend=0), [len(x) for x in others]
        places[0, spaced] = stops - places[1, spaced]
        places[0, ~spaced] = len(tokens) + np.cumsum(places[1, ~spaced]) - places[1, ~spaced]
        return np.concatenate((tokens, np.array([t for x in others for t in x], np.uint16))), places

    def _cut(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of the different words, where they lie, and the number of the word at every place."""
        data, bounds = batch.data, batch.offsets
        starts, ends, _ = batch.words()
        border = np.zeros(len(data) + 1, bool)
        border[bounds] = True
        gap = starts[~border[starts]]
        gap = gap[_IS_SPACE[data[gap - 1]]]
        border[starts], border[ends] = True, True
        border[gap[data[gap - 1] == 32]] = False  # the space belongs to the word
        border[bounds], border[gap - 1] = True, True
        cuts = np.flatnonzero(border)
        first, which = distinct(batch.hashes(cuts[:-1], cuts[1:]))
        tokens, places = self._tokens_of(data, cuts[first], cuts[first + 1])
        places = np.concatenate((places, [[len(tokens)], [1]]), 1)  # the end token
        return np.append(tokens, np.uint16(self.end)), places, np.insert(which, np.searchsorted(cuts, bounds[1:]), len(first))

    def count(self, batch: TextBatch) -> int:
        """How many tokens encode() gives."""
        _, places, which = self._cut(batch)
        return int(places[1][which].sum())

    def encode(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """All tokens in order, an end token after each text, and where each text's tokens end."""
        flat, (starts, sizes), which = self._cut(batch)
        lengths = sizes[which]
        stop = np.cumsum(lengths)
        return flat[np.repeat(starts[which] - stop + lengths, lengths) + np.arange(stop[-1] if len(stop) else 0)], stop[which == len(sizes) - 1]
