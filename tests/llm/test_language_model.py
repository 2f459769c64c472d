"""The n-gram model against plain counting. All texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ticketlens.llm import language_model as lm
from ticketlens.llm import succinct
from ticketlens.llm.textbytes import TextBatch


@pytest.mark.parametrize("n, bits", [(0, 64), (1, 64), (3, 20), (5000, 64), (5000, 30), (70_000, 20)])
def test_packed_numbers_are_found(n, bits):
    draw = np.random.default_rng(n)
    values = np.unique(draw.integers(0, 1 << bits, n, dtype=np.uint64, endpoint=False) if bits < 64 else draw.integers(0, (1 << 64) - 1, n, dtype=np.uint64))
    part = succinct.encode(values, bits)
    assert (succinct.find(part, values) == np.arange(len(values))).all()
    asked = draw.integers(0, (1 << bits) - 1, 2000, dtype=np.uint64)
    want = {int(v): i for i, v in enumerate(values)}
    assert succinct.find(part, asked).tolist() == [want.get(int(v), -1) for v in asked]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    made = []
    for _ in range(400):
        word, words = "a", []
        for _ in range(draw.randrange(1, 60)):
            word = draw.choice({"a": "bbbbc", "b": "ccca", "c": "aaaab"}.get(word, "abc")) if draw.random() < .9 else draw.choice("abcdefgh")
            words.append(word.upper() if draw.random() < .2 else word)
        made.append(" ".join(words))
    return [None, "", " \n", "new words only", *made]


@pytest.fixture(scope="module")
def model(spark, texts):
    lm_docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts) if i % 7 != 3], "text string, n_tokens long").repartition(4)
    return lm.train_model(lm_docs)


def test_single_words_are_scored_exactly(spark, texts, model):
    counts = Counter(w for i, t in enumerate(texts) if i % 7 != 3 for w in [*(t or "").lower().split(), "</end>"])
    total, kinds = sum(counts.values()), len(counts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    got = {r.doc_id: r for r in lm.score_texts(docs, model).collect()}
    assert len(got) == len(texts) and model.tokens == total and model.words == kinds
    for i, t in enumerate(texts):
        tokens = [*(t or "").lower().split(), "</end>"]
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens), rel_tol=1e-9)
    held = [got[i] for i in range(3 + 7, len(texts), 7)]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)  # both below 0
    assert lm.score_texts(docs.limit(0), model).count() == 0


def test_probabilities_add_up_to_one(model):
    words = [*"abcdefgh", "unseen"]
    for context in ("", "a", "b a", "c b a", "h", "unseen", "a unseen"):
        sequence, begins = lm._sequence(TextBatch(pa.array([f"{context} {w}" for w in words] + [context])))
        chance = model.walk(sequence, begins, 3)[-1]
        ends = np.append(begins[1:], len(sequence)) - 1
        last = np.append(ends[:-1] - 1, ends[-1])
        seen = {w: c for w, c in zip([*words, "end"], chance[last])}
        assert abs(sum(seen.values()) - 1) < 0.003, context


@pytest.mark.parametrize("bits", [1, 2, 7, 40, 64])
def test_permuted_keys_are_restored(bits):
    keys = np.unique(np.random.default_rng(bits).integers(0, (1 << bits) - 1, 1000, dtype=np.uint64, endpoint=True))
    permuted = lm.spread(keys, bits)
    assert (lm.gather(permuted, bits) == keys).all() and int(permuted.max()) < 1 << bits


def test_a_phrase_seen_twice_is_learnt(spark, monkeypatch):
    # Made-up words: every one is rare, but one text occurs twice. Many shards, and counts sent in small portions.
    monkeypatch.setattr(lm, "SHARD_TEXT_BYTES", 500)
    texts = [" ".join(f"w{(i * 37 + j * j * 11) % 400}" for j in range(20)) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[7]])], "doc_id long, text string").repartition(3)
    model = lm.train_model(docs)
    assert model.shards > 8
    gain = {r.doc_id: r.score - r.base_score for r in lm.score_texts(docs, model).collect()}
    assert gain[7] == gain[60] and gain[7] > 10 and sorted(gain.values())[-3] < gain[7] / 2


def test_an_empty_corpus_can_be_learnt_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = lm.train_model(docs)
    asked = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {r.doc_id: (r.n_tokens, r.n_known, r.score) for r in lm.score_texts(asked, model).collect()} == {1: (3, 0, 0), 2: (1, 0, 0)}
