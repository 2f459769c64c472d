"""Spelling variants against a comparison of every two words. All texts are made up for the tests."""

import random
import re
from collections import Counter

from ticketlens.llm import spelling_variants as spelling


def near(a, b):
    """One inserted, deleted or replaced letter apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(texts, min_length=5, min_count=3):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    form, rows = {}, {}
    for w, n in words.items():
        others = sorted((-words[x], x) for x in words if near(w, x))
        rows[w] = [n, len(others), None]
        if others and -others[0][0] >= 2 * n:
            form[w], rows[w][2] = others[0][1], -others[0][0]
    for w in words:
        root = w
        while root in form:
            root = form[root]
        rows[w] = (form.get(w), root, *rows[w])
    return rows


def test_variants_match_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    texts = [None, "", " 12 ", "Ñandú ñandú, NANDú", "z" * 70 + " " + "z" * 71]
    letters = "abeoéÉ"
    for _ in range(600):
        word = "".join(draw.choice(letters) for _ in range(draw.randrange(4, 7)))
        texts.append(f"{word}-" * draw.choice((1, 2, 3, 5, 12, 30)) + word.upper())
    texts += ["reciept receipt receipts Receipt"] * 4 + ["receipt receipt"] * 9
    df = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, n long, word string").repartition(5)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(df).collect()}
    assert got == by_hand(texts) and len(got) > 200
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_forms_are_followed_to_the_last(spark):
    words = ["aaaaa", "baaaa", "bbaaa", "bbbaa", "bbbba", "bbbbb", "cbbbb"]
    texts = [" ".join([w] * 3 ** (i + 1)) for i, w in enumerate(words)]
    got = {r.word: r.root for r in spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == dict.fromkeys(words, "cbbbb")
