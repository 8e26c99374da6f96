"""Credentials in documents.

All rules are compiled into one automaton that reads each text once, byte by
byte, and tells where matches of which kinds lie.  Only at these places does
a rule's own expression run, to find how far the match extends.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.automaton import Automaton, compile_rules
from lakeshore.llm.spans import SPANS, span_array, span_report
from lakeshore.session import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the fewest characters of the group that holds it."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False


# Assignments to credential names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published prefixes of code-host, chat, web-API and payment keys, signed web tokens and key files.
FORMAT_RULES = (
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_api", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("payment", r"[sr]k_live_[A-Za-z0-9]+", 0, 24),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    Rule("key_file", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + FORMAT_RULES


@cache
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[re.Pattern]]:
    """The automaton and the expressions of a rule set, built once per process."""
    return (compile_rules([(x.pattern, x.ignore_case) for x in rules]),
            [re.compile(x.pattern.encode(), re.IGNORECASE if x.ignore_case else 0) for x in rules])


def scan_text(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """Spans of secrets as (kind, start, end) in characters: leftmost, not overlapping within a kind.

    A match whose secret is too short is passed over as a whole.
    """
    automaton, expressions = _compiled(rules)
    data = text.encode()
    done = [0] * len(rules)  # where the last match of each rule ended
    spans: list[list[tuple[int, int]]] = [[] for _ in rules]
    for low, end, mask in automaton.scan(data):
        for i, rule in enumerate(rules):
            if mask >> i & 1 and end > done[i]:
                found = expressions[i].search(data, max(low, done[i]))
                done[i] = found.end() if found else len(data)
                if found and len(found[rule.group]) >= rule.least:
                    spans[i].append(found.span())
    borders = sorted({x for found in spans for span in found for x in span})
    place, characters = 0, {0: 0}
    for border in borders:
        characters[border] = characters[place] + len(data[place:border].decode())
        place = border
    return [(rule.kind, characters[a], characters[b]) for rule, found in zip(rules, spans, strict=True) for a, b in found]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets`` to documents: an array of (kind, start, end) spans, in rule order.

    Positions count characters and ends are exclusive.  Null and empty texts
    have none.  Every row is scanned by itself; other columns pass through.
    """
    fixed = tuple(rules)

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        return span_array([scan_text(t.as_py(), fixed) for t in texts])

    return docs.withColumn("secrets", scan(F.coalesce("text", F.lit(""))))


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents by kind and position."""
    return span_report(find_secrets(read_table(spark, root, "documents")), "secrets",
                       [x.kind for x in BASE_RULES], [x.kind for x in RULES])
