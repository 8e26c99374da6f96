"""Word hashing, token counts, exact de-duplication and benchmark passages against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from made_up import SCHEMA, prose, rows

from lakeshore.llm.decontamination import drop_leaked, hit_words, run_decontamination, with_leaks
from lakeshore.llm.exact_dedup import create_index, deduplicate
from lakeshore.llm.token_counts import count_tokens, tokenizer
from lakeshore.llm.words import words_of
from lakeshore.session import run_database

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text: str | None) -> str:
    """Lower-case A-Z only."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_words_and_their_hashes():
    texts = ["The café, THE Café: x1", None, "", "--", "É é", "the", "x1 the"]
    words = words_of(pa.array(texts, pa.string()))
    plain = [WORD.findall(fold(t)) for t in texts]
    assert words.counts.tolist() == [len(x) for x in plain]
    by_hash = {}
    for value, word in zip(words.hashes.tolist(), [w for x in plain for w in x], strict=True):
        assert by_hash.setdefault(value, word) == word
    assert len(by_hash) == len({w for x in plain for w in x})
    assert [int(b - a) for a, b in zip(words.ngrams(3)[1], words.ngrams(3)[1][1:], strict=False)] == [3, 0, 0, 0, 1, 1, 1]


def test_token_counts_equal_the_tokenizers(spark, odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's ok.", "<|startoftext|> a<|ENDOFTEXT|>b <|endoftext|>", "tab\tline\nΣΑΣ İstanbul x\x1cy", "é ́", "  ", None, "🙂 12345"]
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(spark.createDataFrame(rows(texts), SCHEMA), path).collect()}
    count = lambda t: len(tokenizer(path).encode(t, add_special_tokens=False).ids) if t else 0
    assert got == {i: (len((t or "").encode()), count(t)) for i, t in enumerate(texts)}
    plain = sorted((r["n_tokens"], r["n_bytes"]) for r in count_tokens(odd_docs, path).collect())
    assert plain == sorted((count(r["text"]), len((r["text"] or "").encode())) for r in odd_docs.select("text").collect())
    assert count_tokens(no_docs, path).count() == 0


def test_exact_dedup_over_loads_and_runs(spark, odd_docs, no_docs):
    table = f"{run_database(spark, 'digests')}.seen"
    create_index(spark, table, 4)
    first = spark.createDataFrame(rows(["A b", "a B", "É", "é", None, ""]), SCHEMA)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in deduplicate(first, table, buckets=4).collect()}
    assert got == {0: (1, 2, False), 1: (1, 2, True), 2: (2, 1, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True)}
    later = spark.createDataFrame(rows(["a b", "new", "new"], 10), SCHEMA)
    for _ in range(2):  # loading the same rows again changes nothing
        got = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in deduplicate(later, table, buckets=4).collect()}
        assert got == {10: (1, False), 11: (12, False), 12: (12, True)}
    assert spark.table(table).count() == 5
    odd = deduplicate(odd_docs, table, buckets=4)
    assert odd.count() == odd_docs.count()
    sha = hashlib.sha256(b"one").hexdigest()
    assert odd.where("doc_id = 3").first()["text_sha256"] == sha
    assert deduplicate(no_docs, table, buckets=4).count() == 0


@pytest.mark.parametrize("filter_bits", [1 << 20, 64])  # with 64 bits, nearly every window passes the filters
def test_leaks_equal_a_comparison_of_all_windows(spark, tmp_path, filter_bits):
    draw = random.Random(5)
    items = [prose(500 + i, n) for i, n in enumerate([30, 12, 10, 9, 3, 1, 40, 25])] + [["echo"] * 14]
    texts = []
    for i in range(60):
        words = prose(1000 + i, 40)
        item = items[i % len(items)]
        length = draw.choice([5, 9, 10, 11, 14, 40])
        start = draw.randrange(max(1, len(item) - length + 1))
        at = draw.randrange(30)
        words[at:at] = item[start:start + length]
        texts.append(", ".join(words) if i % 2 else " ".join(words).upper() if i % 7 == 0 else " ".join(words))
    windows: dict[tuple, set] = {}
    for i, item in enumerate(items):
        for a in range(max(1, len(item) - 9)):
            windows.setdefault(tuple(WORD.findall(fold(" ".join(item[a:a + 10])))), set()).add(i)
    expected = {}
    for i, text in enumerate(texts):
        words, hit, found = WORD.findall(fold(text)), set(), set()
        for window, ids in windows.items():
            for a in range(len(words) - len(window) + 1):
                if tuple(words[a:a + len(window)]) == window:
                    hit |= set(range(a, a + len(window)))
                    found |= ids
        expected[i] = (len(words), len(hit), found)
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(50, None), (51, "?!"), (0, " ".join(items[0]))],
                                      "item_id long, text string")
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    found = with_leaks(docs, benchmark, filter_bits=filter_bits)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], {x["item_id"] for x in r["leaks"]})
           for r in found.withColumn("n_hit", hit_words("leaks")).collect()}
    assert got == expected
    clean = drop_leaked(docs, benchmark, filter_bits=filter_bits)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, (_, hit, _) in expected.items() if not hit}

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    digest = lambda ids: hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
    assert sorted(map(tuple, run_decontamination(spark, str(tmp_path)).collect())) == [
        (i, n, hit, len(ids), digest(ids), hit > 0) for i, (n, hit, ids) in expected.items()]


def test_leaks_of_odd_tables(spark, odd_docs, no_docs):
    items = [(1, " ".join(prose(2, 40)[5:30])), (2, "one"), (None, "a b c d"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = with_leaks(odd_docs, benchmark)
    leaks = {r["doc_id"]: [tuple(x) for x in r["leaks"]] for r in found.where("size(leaks) > 0").collect()}
    assert leaks == {3: [(0, 1, 2)], 5: [(5, 30, 1)], 6: [(5, 30, 1)]}
    assert found.count() == odd_docs.count()
    assert drop_leaked(odd_docs, benchmark).count() == odd_docs.count() - 3
    assert with_leaks(no_docs, benchmark).count() == 0
    assert with_leaks(odd_docs, benchmark.where("false")).where("size(leaks) = 0").count() == odd_docs.count()
