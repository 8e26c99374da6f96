"""One deterministic automaton for several regular expressions.

The expressions become a nondeterministic automaton, subset construction
makes it deterministic, and partition refinement merges equivalent states.
The result is a flat transition array over bytes that finds, in one pass,
where matches of all expressions lie in a text.
"""

from __future__ import annotations

import re._constants as kinds
import re._parser as parser
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


class _Nfa:
    """States with byte-set arcs and empty arcs, built from parsed expressions."""

    def __init__(self) -> None:
        self.arcs: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.arcs.append([])
        self.free.append([])
        return len(self.arcs) - 1

    def add(self, tree, start: int, fold: bool) -> int:
        """Append a parsed expression after a state and return where it ends."""
        for kind, value in tree:
            if kind in (kinds.LITERAL, kinds.IN):
                bytes_ = set()
                for what, x in [(kind, value)] if kind is kinds.LITERAL else value:
                    if what not in (kinds.LITERAL, kinds.RANGE):
                        raise ValueError(f"unsupported in a character set: {what}")
                    bytes_.update([x] if what is kinds.LITERAL else range(x[0], x[1] + 1))
                if max(bytes_) > 127:
                    raise ValueError("only ASCII characters are supported")
                if fold:
                    bytes_ |= {ord(c) for b in bytes_ for c in (chr(b).lower(), chr(b).upper())}
                end = self.state()
                self.arcs[start].append((frozenset(bytes_), end))
            elif kind is kinds.SUBPATTERN:
                end = self.add(value[3], start, fold)
            elif kind is kinds.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start, fold)].append(end)
            elif kind is kinds.MAX_REPEAT:
                least, most, body = value
                end = start
                for _ in range(least):
                    end = self.add(body, end, fold)
                if most is kinds.MAXREPEAT:
                    loop = self.state()
                    self.free[end].append(loop)
                    self.free[self.add(body, loop, fold)].append(loop)
                    end = loop
                else:
                    exits = [end]
                    for _ in range(most - least):
                        exits.append(end := self.add(body, end, fold))
                    end = self.state()
                    for x in exits:
                        self.free[x].append(end)
            else:
                raise ValueError(f"unsupported in a rule: {kind}")
            start = end
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(found)


def _merge(steps: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text can tell apart (steps: states x bytes).

    The start state stays apart: only there is no match under way.
    """
    group = np.unique(np.where(np.arange(len(accepts)) == 0, -1, accepts), return_inverse=True)[1]
    while True:
        _, first, finer = np.unique(np.column_stack([group, group[steps]]), axis=0, return_index=True, return_inverse=True)
        if finer.max() == group.max():
            start = finer[0]  # renumber so that the start state stays 0
            order = np.argsort(np.where(np.arange(len(first)) == start, -1, np.arange(len(first))), kind="stable")
            place = np.argsort(order)
            return place[finer[steps[first[order]]]], accepts[first[order]]
        group = finer


@dataclass
class Automaton:
    """Transition array (next row offset for row offset + byte) and the rules found at each row."""

    steps: list[int]
    found: dict[int, int]

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """Places of matches in text order, as (low, end, rules).

        A shortest match of each rule in the bit mask starts at ``low`` or
        later and ends at ``end``.
        """
        steps, found, at, low, places = self.steps, self.found, 0, 0, []
        for place, byte in enumerate(data, 1):
            at = steps[at + byte]
            if not at:
                low = place
            elif at in found:
                places.append((low, place, found[at]))
        return places


def shortest(tree) -> list:
    """A parsed expression whose last repetition stops at its least count, where a match is certain."""
    *head, (kind, value) = tree
    if kind is kinds.MAX_REPEAT and value[0]:
        value = (value[0], value[0], value[2])
    elif kind is kinds.SUBPATTERN:
        value = (*value[:3], shortest(value[3]))
    return [*head, (kind, value)]


def compile_rules(patterns: Sequence[tuple[str, bool]]) -> Automaton:
    """Compile (pattern, ignore case) rules; rule i sets bit i where a match ends.

    Supports literals, character sets, groups, alternatives and repetition
    over ASCII, which is all that credential formats need.
    """
    nfa = _Nfa()
    root = nfa.state()
    ends = {}
    for i, (pattern, fold) in enumerate(patterns):
        start = nfa.state()
        nfa.free[root].append(start)
        ends[nfa.add(shortest(parser.parse(pattern)), start, fold)] = 1 << i
    begin = nfa.closure({root})  # every byte may begin a match
    states, rows = {begin: 0}, []
    for now in states_in_order(states):
        moves: list[set[int]] = [set() for _ in range(256)]
        for state in now:
            for bytes_, after in nfa.arcs[state]:
                for byte in bytes_:
                    moves[byte].add(after)
        rows.append([states.setdefault(nfa.closure(x) | begin, len(states)) for x in moves])
    accepts = np.array([sum(ends.get(x, 0) for x in now) for now in states])
    steps, accepts = _merge(np.array(rows), accepts)
    return Automaton((steps * 256).ravel().tolist(), {i * 256: int(x) for i, x in enumerate(accepts) if x})


def states_in_order(states: dict):
    """The states of a growing dictionary, oldest first."""
    done = 0
    while done < len(states):
        yield from (todo := list(states)[done:])
        done += len(todo)
