"""Repair of conversations whose turns are damaged or out of order.

A training conversation is an optional system turn and then pairs of a user
and an assistant turn.  The cheapest edits that reach this form are found by
dynamic programming over four states of the form.  Equal consecutive turns
are one run: its effect on the costs is a power of one min-plus matrix, built
from cached squares.
"""

from __future__ import annotations

from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
ENDS = (".", "!", "?")

RENAME, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5  # costs of edits, and of keeping a turn that is cut short

# Where the form stands: nothing yet, after system, after user, after assistant.
STATES = 4
FINAL = np.array([0, np.inf, np.inf, 0])
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (2, 2, 3, 2)

GONE = "-"  # symbol of a turn that must go; others are the role's first letter, in upper case when cut short


def kept_state(symbol: str, state: int) -> int | None:
    """The state after keeping a turn as it is, or None where the form forbids its role."""
    role = symbol.lower()
    if role == "s" and state == 0:
        return 1
    return NEXT_STATE[state] if role == NEXT_ROLE[state][0] else None


@cache
def edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What may happen to a turn in a state, in the order that settles ties: (edit, cost, state after it)."""
    found = [("D", DELETE, state)]
    if symbol != GONE:
        more = CUT_SHORT if symbol.isupper() else 0
        after = kept_state(symbol, state)
        if after is not None:
            found.append(("K", more, after))
        found.append(("R", RENAME + more, NEXT_STATE[state]))
    return found


def min_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cheapest sums over the middle index: a is n x k, b is k x m."""
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


def insertions() -> np.ndarray:
    """Least cost from state to state by inserted turns alone."""
    steps = np.full((STATES, STATES), np.inf)
    np.fill_diagonal(steps, 0)
    for state, after in enumerate(NEXT_STATE):
        steps[state, after] = INSERT
    return min_plus(min_plus(steps, steps), min_plus(steps, steps))


@cache
def power(symbol: str, exponent: int) -> np.ndarray:
    """Least costs from state to state over 2**exponent turns of one symbol, insertions before each included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return min_plus(half, half)
    step = np.full((STATES, STATES), np.inf)
    for state in range(STATES):
        for _, cost, after in edits(symbol, state):
            step[state, after] = min(step[state, after], cost)
    return min_plus(insertions(), step)


def costs_before(symbol: str, length: int, after: np.ndarray) -> np.ndarray:
    """Least costs to the end, per state, with 0 to ``length`` turns of a run still ahead (one column each).

    Each power of the run's matrix doubles the number of known columns.
    """
    known, exponent = after[:, None], 0
    while known.shape[1] <= length:
        known = np.hstack([known, min_plus(power(symbol, exponent), known)])
        exponent += 1
    return known[:, :length + 1]


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and edits (D, I, K, R) that bring turns into form; of equally cheap ones the first in ASCII order."""
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    ahead = min_plus(insertions(), FINAL[:, None])[:, 0]
    tables = []
    for symbol, length in reversed(runs):
        tables.append(costs_before(symbol, length, ahead))
        ahead = tables[-1][:, -1]
    total, state, audit = int(ahead[0]), 0, []
    for (symbol, length), table in zip(runs, reversed(tables), strict=True):
        costs = table.T.tolist()
        while length:
            now, later = costs[length], costs[length - 1]
            choices = [(edit, after, 1) for edit, cost, after in edits(symbol, state) if cost + later[after] == now[state]]
            if INSERT + now[NEXT_STATE[state]] == now[state]:
                choices.append(("I", NEXT_STATE[state], 0))
            edit, state, used = min(choices)
            audit.append(edit)
            length -= used
    while not FINAL[state] == 0:
        audit.append("I")
        state = NEXT_STATE[state]
    return total, "".join(audit)


def symbols_of(turns: list[dict]) -> tuple[str, dict[str, int]]:
    """One symbol per turn, and how many turns are blank, repeated and cut short (the first fault of each counts)."""
    seen, symbols, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        role, text = turn["role"] or "", turn["text"] or ""
        fault = ("blank" if not text.strip(WHITE) else "duplicate" if (role, text) in seen
                 else "truncated" if not text.rstrip(WHITE).endswith(ENDS) else None)
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        symbols.append(letter if fault is None else letter.upper() if fault == "truncated" else GONE)
        if fault:
            faults[fault] += 1
    return "".join(symbols), faults


def edited(turns: list[dict], audit: str) -> list[dict]:
    """The turns after the edits, as role and text; inserted ones have an empty text."""
    out, state, rest = [], 0, iter(turns)
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else NEXT_ROLE[state]
        state = 1 if role[0] == "s" else NEXT_STATE[state]
        out.append({"role": role, "text": turn["text"] or ""})
    return out


TURNS = "array<struct<role:string,text:string>>"
REPAIR = f"struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,repaired:{TURNS}>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_REPAIR = pa.struct([*((x, pa.int64()) for x in ("blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("repaired", _TURNS)])


def repair(conversations: pa.Array) -> pa.Array:
    """Faults, cheapest edits and repaired turns of conversations given as arrays of (role, text)."""
    found = []
    for turns in conversations:
        turns = turns.as_py()
        symbols, faults = symbols_of(turns)
        cost, audit = cheapest_edits(symbols)
        initials = [(x["role"] or "")[:1] for x in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        found.append({**faults, "illegal": illegal, "cost": cost, "audit": audit, "repaired": edited(turns, audit)})
    return pa.array(found, _REPAIR)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Bring conversations into the form ``[system] (user assistant)+`` by the cheapest edits.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken in order of turn, role and text, nulls first.  Returns
    per conversation:

    * gaps: turn numbers missing between its first and last (null ones aside)
    * blank, duplicate, truncated: turns without text, turns that repeat an
      earlier one, and turns that do not end in ``.``, ``!`` or ``?``
    * illegal: neighbouring turns whose roles may not follow each other
    * cost and audit: Keep costs 0, Rename to user or assistant 1, Delete 2,
      Insert an empty turn 5, and a truncated turn that stays 5 more; blank
      and repeated turns must go.  Of equally cheap edits the audit that
      sorts first counts.
    * repaired: the turns after the edits, an array of (role, text)

    Null roles and texts count as empty.  Rows without a conv_id belong to no
    conversation.  A conversation is one value, held whole by one task, as
    any text is.
    """
    whole = (turns.where("conv_id IS NOT NULL").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    plain = F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    known = F.array_compact(F.transform("turns", lambda x: x["turn"]))
    numbers = F.array_max(known) - F.array_min(known) + 1 - F.size(F.array_distinct(known))
    return (whole.select("conv_id", F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"), F.arrow_udf(repair, REPAIR)(plain).alias("found"))
            .select("conv_id", "gaps", "found.*"))
