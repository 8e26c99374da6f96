"""Conversation repair against a search over all edits; the turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from lakeshore.llm.conversations import cheapest_edits, repair_conversations

FORM = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def searched(symbols: str) -> tuple[int, str]:
    """The cheapest edits by trying them all, cheapest and then first in ASCII order first."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, place, roles = heapq.heappop(queue)
        if place == len(symbols) and FORM.fullmatch(roles):
            return cost, audit
        if not any(FORM.fullmatch(roles + x) for x in ("", "a", "ua")):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", place, roles + role))
        if place < len(symbols):
            now = symbols[place]
            heapq.heappush(queue, (cost + 2, audit + "D", place + 1, roles))
            if now != "-":
                more = 5 if now.isupper() else 0
                heapq.heappush(queue, (cost + more, audit + "K", place + 1, roles + now.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + 1 + more, audit + "R", place + 1, roles + role))


def test_edits_equal_a_full_search():
    draw = random.Random(3)
    cases = ["", "s", "a", "u", "-", "A", "ua", "sua", "uu", "uuuu", "aaa", "sss", "xU", "UA", "SUA"]
    cases += ["".join(draw.choices("suaxSUAX-", k=draw.randint(1, 6))) for _ in range(150)]
    for symbols in cases:
        assert cheapest_edits(symbols) == searched(symbols), symbols


@pytest.mark.parametrize("symbol", ["u", "A", "x", "-", "s"])
def test_long_runs_cost_what_their_turns_cost(symbol):
    cost, audit = cheapest_edits(symbol * 5001)
    assert cheapest_edits(symbol * 5001 + "-")[0] == cost + 2
    assert audit.count("D") + audit.count("K") + audit.count("R") == 5001
    assert cost == sum({"D": 2, "K": 0, "R": 1, "I": 5}[x] for x in audit) + (5 * (5001 - audit.count("D")) if symbol.isupper() else 0)


def test_reports_of_conversations(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "assistant", "cut of"), (2, 4, "assistant", "Whole. \n"),
        (3, None, "user", " \t"), (3, None, None, None),
        (4, 7, "tool", "It rains."), (4, None, "user", "Weather?"),
        (None, 1, "user", "Nobody."),
    ]
    odd = spark.createDataFrame(turns, SCHEMA).selectExpr("*", "'x' AS audit", "1 AS cost", "2 AS found", "3 AS turns")
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"],
                          [tuple(x) for x in r["repaired"]]) for r in repair_conversations(odd).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]),
        2: (2, 0, 1, 1, 2, 4, "KDDK", [("user", "Hi!"), ("assistant", "Whole. \n")]),
        3: (0, 2, 0, 0, 1, 4, "DD", []),
        4: (0, 0, 0, 0, 1, 1, "KR", [("user", "Weather?"), ("assistant", "It rains.")]),
    }
    assert repair_conversations(odd.where("false")).count() == 0


def test_a_long_conversation_with_long_texts(spark):
    turns = [(5, i, "user" if i % 2 == 0 else "assistant", f"{i} " + "word " * 2000 + ".") for i in range(600)]
    row = repair_conversations(spark.createDataFrame(turns, SCHEMA)).first()
    assert (row["cost"], row["audit"]) == (0, "K" * 600)
