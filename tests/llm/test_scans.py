"""Secrets and personal data against plain expressions.  All credentials and addresses here are made up."""

from __future__ import annotations

import functools
import operator
import random
import re

from made_up import SCHEMA, prose, rows

from lakeshore.llm.automaton import compile_rules
from lakeshore.llm.personal_data import emails, entities, find_personal_data
from lakeshore.llm.secret_scan import BASE_RULES, RULES, find_secrets, scan_text
from lakeshore.llm.spans import span_report


def test_automaton_finds_what_the_expressions_find():
    patterns = [("ab+c", False), ("(x|yz)?q{2,3}", True), ("[0-9]{4}", False), ("a[bc]*d", False)]
    automaton = compile_rules(patterns)
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices("abcdxyzqQ0189é", k=draw.randrange(12)))
        expected = sum(1 << i for i, (p, fold) in enumerate(patterns) if re.search(p, text, re.IGNORECASE if fold else 0))
        places = automaton.scan(text.encode())
        assert functools.reduce(operator.or_, (rules for _, _, rules in places), 0) == expected, text
        for low, end, rules in places:
            part = text.encode()[low:end].decode()
            for i, (p, fold) in enumerate(patterns):
                if rules >> i & 1:
                    assert re.search(f"({p})$", part, re.IGNORECASE if fold else 0), (text, low, end)


def test_secret_spans_equal_plain_matches():
    parts = ["password", "token", "API_KEY", "apikey", "=", ":", " ", "'", '"', "AKIA", "ABCDEF0123456789", "0123456789abcdef", "abc", "é", "ghp_", "Z" * 36, "\n"]
    draw = random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(10)))
        expected = [(r.kind, *m.span()) for r in RULES for m in re.finditer(r.pattern, text, re.ASCII | (re.IGNORECASE if r.ignore_case else 0))
                    if len(m[r.group]) >= r.least]
        assert scan_text(text) == expected, text
        runs = [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [x[1:] for x in scan_text(text) if x[0] == "hex"] == runs, text


def test_secret_report(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(rows(["é token: 0123456789abcdef01234567", None]), SCHEMA)
    report = span_report(find_secrets(docs), "secrets", [r.kind for r in BASE_RULES], [r.kind for r in RULES]).orderBy("doc_id").collect()
    assert [(r["n_assign"], r["n_access"], r["n_hex"], r["spans"]) for r in report] == [(1, 0, 1, "assign:2:33,hex:9:33"), (0, 0, 0, "")]
    assert find_secrets(odd_docs).where("size(secrets) > 0").count() == 0
    assert find_secrets(no_docs).count() == 0


def test_entities():
    text = "a.b@mail.example.com, 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-0199"
    assert [(kind, text[a:b]) for kind, a, b in entities(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")]
    padded = f"10.0.0.{'0' * 5000}7"  # leading zeros don't make a part larger
    assert entities(f"{padded} 1.2.3.{'0' * 500}256") == [("ip", 0, len(padded))]
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    draw = random.Random(3)
    for _ in range(5000):
        text = "".join(draw.choices(["a", "b_", "@", ".", "c", "-", " ", "é"], k=draw.randrange(14)))
        assert emails(text) == [m.span() for m in plain.finditer(text)], text


def test_labels_of_known_entities_reveal_unknown_identifiers(spark, odd_docs, no_docs):
    texts = [f"{' '.join(prose(i, 5))} contact: user{i}@mail.example.com" for i in range(12)]
    texts += ["contact: QX-77-1234", "version: 2024", "contact: nobody"] + [f"version: {i}.{i}" for i in range(9)]
    found = {r["doc_id"]: r["personal"] for r in find_personal_data(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert [(x["kind"], texts[12][x["start"]:x["end"]]) for x in found[12]] == [("context", "QX-77-1234")]
    assert not found[13]
    assert not found[14]
    assert all(x["kind"] == "email" for i in range(12) for x in found[i])
    assert find_personal_data(odd_docs).count() == odd_docs.count()
    assert find_personal_data(no_docs).count() == 0


def test_words_around_known_entities_reveal_unknown_identifiers(spark):
    # Numbers and addresses are made up for the test.
    before = [f"{' '.join(prose(i, 4))} é my member number is +1 (555) 010-01{i:02} {' '.join(prose(50 + i, 4))}" for i in range(12)]
    after = [f"{' '.join(prose(100 + i, 4))} user{i}@mail.example.com reaches my desk {' '.join(prose(150 + i, 4))}" for i in range(12)]
    mixed = [f"{' '.join(prose(200 + i, 4))} come to us at {x}" for i, x in enumerate(
        [f"10.0.0.{i}" for i in range(8)] + ["noon", "home", "night", "once", "dawn", "last", "sea"])]
    unseen = ["hello, my member number is 12345678.", "Ask: QX-77-1234 reaches my desk", "do come to us at 20301", "the hall holds 12345678 people"]
    texts = unseen + before + after + mixed
    found = {r["doc_id"]: [(x["kind"], texts[r["doc_id"]][x["start"]:x["end"]]) for x in r["personal"]]
             for r in find_personal_data(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert [found[i] for i in range(4)] == [[("context", "12345678")], [("context", "QX-77-1234")], [], []]
    assert all(kind != "context" for i in range(4, len(texts)) for kind, _ in found[i])
