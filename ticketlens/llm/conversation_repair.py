"""Repair of conversations whose turns are missing, repeated, empty or given to the wrong role.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. Every
turn is kept (K), given another role (R) or deleted (D), and empty turns are inserted (I), at the least
total cost. Of equally cheap repairs the one whose letters come first in ASCII order is taken.

Which roles may follow depends on four states only. So costs are a vector of four numbers, and a long
conversation is solved as D. Hirschberg did for strings (1975): costs from the front and from the back
meet in the middle, the best state to cross in is fixed, and both halves are solved on their own. That
needs no table of all turns and states.

Turns are put in order by a range sort, which splits a long conversation over many tasks. Only a few
numbers for each turn are gathered by conversation; texts are joined to the finished plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.session import cut_lineage

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER_NEXT = (USER, USER, ASSISTANT, USER)  # the state once the turn due next is there
CLOSING = ("", "II", "I", "")  # turns to insert at the end
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3  # costs
FINE, DOOMED, CUT_OFF = range(3)  # a turn to be deleted in any case; one whose text breaks off
NEVER = 1 << 60
INITIALS = "sua"
BLANK = r"\A[\x20\x09-\x0D]*+\z"
ENDED = r"[.!?][\x20\x09-\x0D]*+\z"
CACHED_TURNS = 64


@lru_cache
def _moves(code: int) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, letters) of everything that can be done about one turn."""
    initial, fault = divmod(code, 3)
    moves = [(state, state, DELETE, "D") for state in range(4)]
    if fault == DOOMED:
        return moves
    for state in range(4):
        for before, at in (("", state), ("I", AFTER_NEXT[state])):
            cost = INSERT * len(before) + TRUNCATED * (fault == CUT_OFF)
            if initial == 0 and at == START:
                moves.append((state, SYSTEM, cost, before + "K"))
            due = 2 if at == USER else 1
            moves.append((state, AFTER_NEXT[at], cost, before + "K") if initial == due else (state, AFTER_NEXT[at], cost + REROLE, before + "R"))
    return moves


def _from_front(codes: bytes, state: int) -> tuple[list[int], list[int]]:
    """Least cost to reach each state, and the states' order by their letters so far."""
    cost, rank = [NEVER] * 4, [0] * 4
    cost[state] = 0
    for code in codes:
        best = {}
        for before, after, step, letters in _moves(code):
            if cost[before] < NEVER:
                way = (cost[before] + step, rank[before], letters)
                if after not in best or way < best[after]:
                    best[after] = way
        cost, rank = [NEVER] * 4, [0] * 4
        # Letters of one turn never start those of another, so the order holds whatever follows.
        for place, after in enumerate(sorted(best, key=lambda s: best[s][1:])):
            cost[after], rank[after] = best[after][0], place
    return cost, rank


def _from_back(codes: bytes, state: int) -> list[int]:
    """Least cost from each state to `state` at the end."""
    cost = [NEVER] * 4
    cost[state] = 0
    for code in reversed(codes):
        new = [NEVER] * 4
        for before, after, step, _ in _moves(code):
            new[before] = min(new[before], step + cost[after])
        cost = new
    return cost


def _letters(codes: bytes, first: int, last: int) -> list[str]:
    """The letters for each turn on the best way from one state to another."""
    if len(codes) == 1:
        return [min((step, letters) for before, after, step, letters in _moves(codes[0]) if (before, after) == (first, last))[1]]
    half = len(codes) // 2
    front, rank = _from_front(codes[:half], first)
    back = _from_back(codes[half:], last)
    crossing = min(range(4), key=lambda s: (front[s] + back[s], rank[s]))
    return _letters(codes[:half], first, crossing) + _letters(codes[half:], crossing, last)


def cheapest_repair(codes: bytes) -> tuple[int, list[str]]:
    """Cost and letters for each turn of a conversation; what is inserted at its end goes with the last turn.

    A code is three times the role (0 system, 1 user, 2 assistant, 3 other) plus the turn's fault.
    """
    if not codes:
        return 0, []
    cost, rank = _from_front(codes, START)
    total = [cost[s] + INSERT * len(CLOSING[s]) for s in range(4)]
    last = min(range(4), key=lambda s: (total[s], rank[s]))
    letters = _letters(codes, START, last)
    letters[-1] += CLOSING[last]
    return total[last], letters


_cached_repair = lru_cache(1 << 14)(cheapest_repair)


def _roles(letters: list[str], codes: bytes) -> Iterator[str | None]:
    """The role each letter gives; None where the turn keeps its own or goes."""
    state = START
    for code, group in zip(codes, letters, strict=True):
        for letter in group:
            if letter in "IR":
                yield "assistant" if state == USER else "user"
            else:
                yield None
            if letter != "D":
                state = SYSTEM if letter == "K" and code < 3 else AFTER_NEXT[state]


STEPS = "array<struct<place:long,edit:string,role:string>>"
PLAN = f"conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, steps {STEPS}"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        bounds = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        turns = lists.flatten()
        place, code, same = (turns.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        order = np.lexsort((place, same, owner))
        repeated = np.zeros(len(place), bool)
        repeated[order[1:]] = (same[order[1:]] == same[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
        initial, fault = code // 3, code % 3
        duplicate = repeated & (fault != DOOMED)
        follows = owner[1:] == owner[:-1]
        pair = initial[:-1] * 4 + initial[1:]
        illegal = follows & ~np.isin(pair, (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))
        counts = [np.bincount(owner[mask], minlength=batch.num_rows) for mask in (fault == DOOMED, duplicate, (fault == CUT_OFF) & ~duplicate)]
        counts.append(np.bincount(owner[1:][illegal], minlength=batch.num_rows))
        codes = np.where(duplicate, initial * 3 + DOOMED, code).astype(np.uint8).tobytes()
        costs, ends, places, edits, roles = [], [0], [], [], []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            own = codes[start:end]
            cost, letters = (_cached_repair if len(own) <= CACHED_TURNS else cheapest_repair)(own)
            costs.append(cost)
            places.append(np.repeat(place[start:end], [len(x) for x in letters]))
            edits.extend("".join(letters))
            roles.extend(_roles(letters, own))
            ends.append(len(edits))
        steps = pa.StructArray.from_arrays([pa.array(np.concatenate(places)), pa.array(edits, pa.string()), pa.array(roles, pa.string())], ["place", "edit", "role"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(costs, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "steps"])


def plan_repairs(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns with their place in the whole order, and one plan for each conversation (columns of PLAN)."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("text", "role"))
    ordered = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).where("conv_id is not null")
    by = ["conv_id", "turn", "role", "text"]
    placed = cut_lineage(ordered.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id()), "turns")
    fault = F.when(F.col("text").rlike(BLANK), DOOMED).when(F.col("text").rlike(ENDED), FINE).otherwise(CUT_OFF)
    found = F.position(F.substring("role", 1, 1), F.lit(INITIALS))
    initial = F.when((F.col("role") == "") | (found == 0), 3).otherwise(found - 1)
    numbers = placed.select("conv_id", "turn", F.struct("place", (initial * 3 + fault).alias("code"), F.xxhash64("role", "text").alias("same")).alias("t"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long")
    gathered = numbers.groupBy("conv_id").agg(gaps.alias("gaps"), F.array_sort(F.collect_list("t")).alias("turns"))
    return placed, cut_lineage(gathered.mapInArrow(_plan, PLAN), "repairs")


def _steps(placed: DataFrame, plans: DataFrame) -> DataFrame:
    steps = plans.select("conv_id", F.posexplode("steps").alias("step", "s")).select("conv_id", "step", "s.place", "s.edit", F.col("s.role").alias("given"))
    return steps.join(placed.select("place", "role", "text"), "place").select(
        "conv_id", "step", "edit", F.coalesce("given", "role").alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every step of every conversation's repair: conv_id, step, edit, role and text.

    The steps other than D, in order, are the repaired conversation. Turns stand in the order of `turn`
    (nulls first), then role and text. A null role or text counts as one space; turns without visible text
    and repeated ones are always deleted. Rows without `conv_id` are left out and other columns ignored.
    An empty table gives none.
    """
    return _steps(*plan_repairs(turns))


def repair_digest(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the repair's cost and letters, and a hash of the repaired turns.

    `gaps` counts turn numbers missing between the first and the last, `illegal` neighbours whose roles
    may not follow each other. Here a conversation's text does meet in one task, since it has one hash.
    """
    placed, plans = plan_repairs(turns)
    line = F.struct("step", F.concat_ws(":", "role", "text").alias("line"))
    lines = _steps(placed, plans).where("edit <> 'D'").groupBy("conv_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    whole = F.coalesce(F.array_join(F.transform("lines", lambda x: x["line"]), "\n"), F.lit(""))
    return plans.join(lines, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join(F.transform("steps", lambda s: s["edit"]), "").alias("audit"), F.sha2(whole, 256).alias("repaired_sha256"))
