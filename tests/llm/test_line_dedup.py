"""Repeated lines against plain Python."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from made_up import SCHEMA, prose, rows

from lakeshore.llm.line_dedup import WHITE, drop_repeated_lines


def key_of(line: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(WHITE))


def plain(docs: list[tuple[int | None, str | None]], shortest: int, documents: int) -> list[tuple]:
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key_of(line)) >= shortest:
                holders[key_of(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key_of(x), ())) < documents or max(holders[key_of(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_lines_equal_a_plain_count(spark, odd_docs, no_docs):
    draw = random.Random(9)
    common = [" ".join(prose(70 + i, 3)) for i in range(8)] + ["ÉÀ" * 10, "short"]
    texts = []
    for i in range(60):
        lines = [draw.choice([" ".join(prose(draw.randint(100, 400), 3)), draw.choice(common)]) for _ in range(draw.randint(1, 9))]
        texts.append("\n".join(draw.choice(["", " ", "\t\v"]) + (x.upper() if draw.random() < 0.2 else x) + draw.choice(["", "\r"]) for x in lines))
    texts += [None, "", "\n\n", "\n".join(common * 400)]
    data = rows(texts)
    data += data[:6] + [(3, "\n".join(common[:3]), None, None, None), (None, "\n".join(common), None, None, None)]
    found = drop_repeated_lines(spark.createDataFrame(data, SCHEMA), shortest=15, documents=5)
    got = sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()), key=str)
    assert got == sorted(plain([x[:2] for x in data], 15, 5), key=str)
    assert any(x[3] for x in got)
    odd = drop_repeated_lines(odd_docs, documents=2)
    assert odd.count() == odd_docs.count() and odd.agg({"n_dropped": "max"}).first()[0] == 1  # the copy with the smaller id
    assert drop_repeated_lines(no_docs).count() == 0
