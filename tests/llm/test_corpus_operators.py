"""Corpus operators against brute force on small tables. All texts, secrets and personal data are made up."""

import hashlib
import math
import os
import random
import re
import string
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticketlens.llm import fingerprints, language_id, long_repeats, mixing, near_duplicates, personal_data, quality, secrets, segmentation, spans, training_order

PROSE = " ".join(f"word{i} speaks, plainly." for i in range(40))
TEXTS = [None, "", " \n ", PROSE, PROSE, PROSE + " One more end.", "short text", "é " * 300, PROSE[:400] + "\n" + "x" * 5000, "A | B | C | D\n" * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", i, -i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept long, size long")


def test_near_duplicates_link_copies_and_leave_empty_texts_alone(docs):
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8, 9: 9}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_many_short_near_duplicates_take_little_memory():
    n, shared = 6000, 20
    key = np.concatenate((np.tile(np.arange(shared), n), np.arange(n) + shared))
    owner = np.concatenate((np.repeat(np.arange(n), shared), np.arange(n)))
    tracemalloc.start()
    links = near_duplicates.confirmed_links(np.arange(n), key, owner, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [(0, i) for i in range(1, n)] and peak < 300 << 20


def test_families_of_many_documents_are_compared_in_blocks(spark, monkeypatch):
    confirm = near_duplicates._confirm(80)

    def bounded(table):
        assert table.num_rows < 50
        return confirm(table)

    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    monkeypatch.setattr(near_duplicates, "_confirm", lambda percent: bounded)
    words = [f"w{i}" for i in range(60)]
    df = spark.createDataFrame([(i, " ".join([*words, f"end{i}"])) for i in range(60)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(df).collect()} == {0}


def test_long_repeats_match_brute_force(docs):
    seen, want = {}, {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], i) < i:
                gone.update(range(at, at + 50))
        want[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    assert {r.doc_id: bytes(r.kept) for r in long_repeats.remove_long_repeats(docs).collect()} == want


def test_quality_keeps_prose_and_drops_menus(docs):
    kept = {r.doc_id for r in quality.measure_quality(docs).where("kept").collect()}
    assert {3, 4, 5} <= kept and not kept & {0, 1, 2, 6, 9}
    assert quality.clean_documents(docs).columns == docs.columns


def test_quality_keeps_long_lines_that_mention_a_notice_phrase(spark):
    article = PROSE + " The site sets a cookie, and its code is licensed."
    df = spark.createDataFrame([(1, article), (2, PROSE + "\nThis site uses cookies."), (3, "Cookie, privacy policy, terms of use. " * 8)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in quality.clean_documents(df).collect()} == {1: article, 2: PROSE + "\n"}


def test_quality_counts_letters_of_every_script(spark):
    lines = ["Сегодня представители NATO встретились в столице, чтобы обсудить новые планы.", "आज NATO की बैठक में कई देशों के नेता शामिल हुए।", "今天 NATO 会议 在 首都 举行。"]
    df = spark.createDataFrame([(i, PROSE + "\n" + x) for i, x in enumerate([*lines, "BUY ÉCLAIRS ÀNÉW NOW", "КУПИТЕ ЭТО СЕЙЧАС"])], "doc_id long, text string")
    assert {r.doc_id: r.text for r in quality.clean_documents(df).collect()} == {i: PROSE + "\n" + (lines[i] if i < 3 else "") for i in range(5)}


def test_fingerprints_ignore_paragraph_order(spark):
    df = spark.createDataFrame([(1, "a b\nc"), (2, "c\na b"), (3, "a b\nd"), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(df).collect()}
    assert got[1] == got[2] != got[3] and got[4] == got[5]
    assert fingerprints.edited_fingerprints(df.limit(0)).count() == 0


def test_fingerprints_count_every_run_of_a_long_text(spark):
    df = spark.createDataFrame([(1,), (2,)], "doc_id long").selectExpr("doc_id", "repeat('\n', 2200000 + int(doc_id)) as text")
    got = fingerprints.edited_fingerprints(df).collect()
    assert len({r.fingerprint for r in got}) == 2 and all(r.near_next > 0.999 for r in got)


def test_context_reveals_identifiers_of_unknown_form(spark):
    rows = [(i, f"Please use contact line: +1 202 555 01{i:02d} today.") for i in range(12)] + [(20, "Please use contact line: 88-1234-5678 today."), (21, "In version 20240 all is well.")]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[20] == "context:25:37" and got[21] == "" and got[0].startswith("phone:25:")


def test_context_of_frequent_words_reveals_identifiers(spark):
    rows = [(i, f"My number is +1 202 555 01{i:02d} today.") for i in range(12)] + [(20, "My number is 88-1234-5678 today.")] + [(i, "This is what it is.") for i in range(30, 130)]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[20] == "context:13:25" and got[30] == ""


def test_identifiers_found_by_context_lead_to_further_patterns(spark):
    numbers = [f"88-1234-56{i}" for i in range(10, 16)]
    texts = [f"Please use contact line: +1 202 555 01{i:02d} today." for i in range(12)] + [f"Please use contact line: {n} today." for n in numbers[:5]]
    texts += [f"Send it from savings account {n} now." for n in numbers]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_digest(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[len(texts) - 1] == "context:29:41"


def test_random_strings_are_secrets_and_uuids_are_not(spark):
    rows = [(1, "key 9fK2xQ7vLm4Zt8Rb3Wc6Yp1N end"), (2, "id 123e4567-e89b-12d3-a456-426614174000 end"), (3, "aaaaaaaaaaaaaaaaaaaaaaaa1111"), (4, None)]
    got = {r.doc_id: r.spans for r in secrets.secret_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "random:4:28", 2: "", 3: "", 4: ""}


def test_windows_of_long_strings_equal_brute_force(spark):
    """Made-up strings: random, repetitive, and repetitive with one random stretch at a piece's edge."""
    draw = random.Random(7)
    letters = string.ascii_letters + string.digits
    noise = lambda n: "".join(draw.choice(letters) for _ in range(n))
    values = [noise(20), noise(400), "ab1" * 200, *("ab1" * k + noise(20) + "ab1" * 40 for k in range(12, 26)), "x" * 19]

    def most(value):
        windows = [Counter(value[i:i + 20]) for i in range(len(value) - 19)]
        return max((-sum(n / 20 * math.log2(n / 20) for n in w.values()) for w in windows), default=0)

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, value string")
    got = {r.id: r.found for r in df.select("id", secrets.has_random_window(F.col("value"), F.lit(3.7)).alias("found")).collect()}
    assert got == {i: most(v) >= 3.7 for i, v in enumerate(values)}


def test_spans_of_very_many_matches_equal_brute_force(spark):
    texts = ["é 12 ab 345 " * k for k in (0, 1, 63, 64, 65, 1000)] + ["7"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: [(s.start, s.end, s.value) for s in r.s] for r in df.select("id", spans.find_spans(F.col("text"), "[0-9]+").alias("s")).collect()}
    assert got == {i: [(*m.span(), m.group()) for m in re.finditer("[0-9]+", t)] for i, t in enumerate(texts)}


def test_mix_respects_limits_and_repeats_itself(docs):
    mix = sorted(map(tuple, mixing.mix_sources(docs).collect()))
    assert mix == sorted(map(tuple, mixing.mix_sources(docs).collect())) and len(mix) == len(TEXTS)
    assert max(row[-1] for row in mix) <= 2


@pytest.mark.parametrize(("share", "short", "long"), [(0.4, 0.186, 0.464), (1.5, 0.696, 1.741), (1.9, 1.567, 2)])
def test_long_documents_are_taken_more_often(spark, share, short, long):
    # 3,000 texts of 3 words and 1,000 of 30: copies in proportion to 2 and 5 binary digits, at most 2
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.expr("repeat('w ', if(id % 4 = 0, 30, 3))").alias("text"))
    mix = mixing.mix_sources(rows, share).groupBy("size").agg(F.avg("copies"), F.sum(F.col("copies") * F.col("size")), F.first("target")).orderBy("size").collect()
    assert [r[1] for r in mix] == pytest.approx([short, long], abs=0.05)
    assert sum(r[2] for r in mix) == pytest.approx(mix[0][3], abs=30) and mix[0][3] == pytest.approx(39_000 * share)


def test_languages(spark):
    rows = [("the cat and the dog are here", "en"), ("der Hund und die Katze sind hier", "de")] * 5
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(1, "the dog"), (2, "die Katze und"), (3, "12 !"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify_languages(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_phrases_equal_those_of_a_parse_letter_by_letter():
    rng = random.Random(5)
    samples = {"a": ["".join(rng.choices("abc d", k=300)), "xyzxyz"], "b": ["".join(rng.choices("aab ", k=200)), "ccc"]}
    model = language_id.LanguageModel(samples)
    joined = ["".join(rng.choices(letters, k=n)) for letters in ("abc", "abcd q", "a") for n in (1, 255, 256, 257, 900, 3000)]
    texts = pa.array([None, "", *joined, "c" * 2000, " ".join(samples["a"]) * 5, "\u4e00" * 600])
    counts, sizes = model.phrases(texts)

    def parse(text, sample):
        at = found = 0
        while at < len(text):
            to = at + 1
            while to < len(text) and text[at:to + 1] in sample:
                to += 1
            at, found = to, found + 1
        return found

    plain = language_id.normalise(texts).to_pylist()
    sources = [" ".join(language_id.normalise(pa.array(samples[x])).to_pylist()) for x in model.languages]
    assert counts.tolist() == [[parse(text, sample) for sample in sources] for text in plain]
    assert sizes.tolist() == list(map(len, plain))


def test_languages_with_large_alphabets_of_their_own():
    samples = {f"l{i}": ["".join(chr(0x4E00 + 500 * i + 37 * k % 300) for k in range(600))] for i in range(4)}  # made-up texts
    model = language_id.LanguageModel(samples)
    assert model.predict(pa.array([x[0][50:90] for x in samples.values()]))[0] == sorted(samples)
    assert len(set(model.phrases(pa.array(["\u0436" * 9]))[0][0])) == 1 and model.phrases(pa.array(["\u0436" * 9]))[0][0][0] == 9


def test_training_order_holds_every_token_once(docs, work_dir):
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    n = training_order.write_training_order(docs.coalesce(1), ranks, work_dir, length=16, per_shard=10)
    rows = training_order.read_training_order(docs.sparkSession, work_dir, length=16, per_shard=10).collect()
    assert sorted(r.slot for r in rows) == list(range(n))
    later = training_order.read_training_order(docs.sparkSession, work_dir, length=16, per_shard=10, start=15).collect()
    assert sorted(r.slot for r in later) == list(range(15, n))


def test_segmentations_differ_and_decode(docs):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    vocabulary = segmentation.Vocabulary(model)
    for row in segmentation.sample_segmentations(docs, model, k=3).collect():
        ids = [bytes(s.ids) for s in row.segmentations]
        assert len(set(ids)) == len(ids) and {vocabulary.decode(x) for x in ids} == {TEXTS[row.doc_id] or ""}


def test_words_far_before_an_identifier_count(spark):
    rows = [(i, f"Please use contact line{'.' * 90} +1 202 555 01{i:02d} today.") for i in range(12)] + [(20, f"Please use contact line{'.' * 500} 88-1234-5678 today.")]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[20] == "context:524:536"


def test_known_forms_match_plain_patterns(spark):
    """All addresses and numbers here are made up."""
    draw = random.Random(8)
    parts = ["a.b@c-d.org", "x@y", "@", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 (20) 7946 0958", "+1", "é", "\n", " ", "-", "7" * 14, "id", "9"]
    texts = [None, "", *("".join(draw.choice(parts) for _ in range(draw.randrange(1, 30))) for _ in range(300)), "log 10.0.0.1 u@v.com\n" * 5000]

    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def known(text):
        found = []
        for rank, (kind, pattern) in enumerate({
            "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}.items()):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                    found.append((m.start(), rank, m.end(), kind))
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))

    got = {r.doc_id: r.base_sha256 for r in personal_data.personal_data_digest(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {i: hashlib.sha256(known(t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_prose_may_use_the_marks_of_any_script(spark):
    hindi = "यह एक साधारण वाक्य है जो किसी घटना के बारे में बताता है। " * 15
    df = spark.createDataFrame([(1, " ".join(f"{w}{i}" if w != "है।" else w for i, w in enumerate(hindi.split())))], "doc_id long, text string")
    assert [r.kept for r in quality.measure_quality(df).collect()] == [True]


def test_mixed_documents_keep_columns_of_any_name(docs):
    named = docs.selectExpr("*", "'x' as copies", "1 as taken_id", "2 as col")
    taken = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect() if r.copies}
    mixed = mixing.mixed_documents(named)
    assert mixed.columns == named.columns and {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == taken


def test_an_empty_table_has_no_training_order(docs, work_dir):
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    assert training_order.write_training_order(docs.limit(0), ranks, work_dir) == 0
    assert training_order.read_training_order(docs.sparkSession, work_dir).count() == 0
