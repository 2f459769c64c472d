"""Conversation repair against an exhaustive search. All conversations are made up for the tests."""

import itertools
import random
import re

from ticketlens.llm import conversation_repair as repair

ROLES = ["system", "user", "assistant", "tool"]
GRAMMAR = re.compile("(s?(ua)+)?")


def exhaustive(codes):
    """The least (cost, letters) over all edits with up to three inserted turns anywhere."""
    best = None
    gaps = [("", ""), ("I", "u"), ("I", "a"), ("II", "ua"), ("II", "au")]
    for edits in itertools.product("DKua", repeat=len(codes)):
        for fills in itertools.product(gaps, repeat=len(codes) + 1):
            letters, roles, cost = fills[0][0], fills[0][1], 3 * len(fills[0][0])
            for code, edit, fill in zip(codes, edits, fills[1:]):
                initial, fault = divmod(code, 3)
                if edit != "D" and fault == 1:
                    break
                cost += {"D": 4, "K": 0}.get(edit, 3) + 3 * (fault == 2 and edit != "D") + 3 * len(fill[0])
                letters += ("R" if edit in "ua" else edit) + fill[0]
                roles += {"D": "", "K": "suao"[initial]}.get(edit, edit) + fill[1]
            else:
                if GRAMMAR.fullmatch(roles) and (best is None or (cost, letters) < best):
                    best = (cost, letters)
    return best


def test_repairs_are_the_cheapest_and_the_first_of_equals():
    for n in range(3):
        for codes in itertools.product(range(12), repeat=n):
            cost, letters = repair.cheapest_repair(bytes(codes))
            assert (cost, "".join(letters)) == exhaustive(codes), codes
    draw = random.Random(5)
    for _ in range(12):
        codes = [draw.randrange(12) for _ in range(3)]
        cost, letters = repair.cheapest_repair(bytes(codes))
        assert (cost, "".join(letters)) == exhaustive(codes), codes


def whole_table(codes):
    """The same by keeping the best letters of every state, for conversations too long to search."""
    ways = {0: (0, "")}
    for code in codes:
        new = {}
        for before, after, cost, letters in repair._moves(code):
            if before in ways:
                way = (ways[before][0] + cost, ways[before][1] + letters)
                new[after] = min(new.get(after, way), way)
        ways = new
    return min((cost + 3 * len(repair.CLOSING[s]), letters + repair.CLOSING[s]) for s, (cost, letters) in ways.items())


def test_long_conversations_are_solved_in_halves():
    draw = random.Random(6)
    for n in (7, 50, 700):
        codes = bytes(draw.choice((0, 3, 3, 4, 5, 6, 6, 8, 9)) for _ in range(n))
        cost, letters = repair.cheapest_repair(codes)
        assert (cost, "".join(letters)) == whole_table(codes)


def test_steps_give_the_repaired_conversation(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "Go on"), (1, None, "system", "Be kind."),
            (2, 0, None, None), (3, 0, "assistant", "Done."), (None, 0, "user", "Lost."), (4, 0, "tool", "x" * 300_000 + ".")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as place", "2 as step")
    got = {}
    for r in sorted(repair.repair_conversations(turns).collect(), key=lambda r: (r.conv_id, r.step)):
        got.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert got[1] == [("K", "system", "Be kind."), ("K", "user", "Hi."), ("K", "assistant", "Yes?"), ("D", "assistant", "Yes?"), ("D", "user", "Go on")]
    assert got[2] == [("D", " ", " ")] and got[3] == [("I", "user", ""), ("K", "assistant", "Done.")] and [x[0] for x in got[4]] == ["D"]
    digest = {r.conv_id: r for r in repair.repair_digest(turns).collect()}
    assert digest[1][1:8] == (2, 0, 1, 1, 1, 8, "KKKDD") and digest[2][1:8] == (0, 1, 0, 0, 0, 4, "D")
    assert repair.repair_digest(turns.limit(0)).count() == 0
