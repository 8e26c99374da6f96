"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import pytest
from made_up import SCHEMA, prose, rows

from lakeshore.llm import near_duplicates
from lakeshore.llm.components import components
from lakeshore.llm.near_duplicates import choose_bands, drop_near_duplicates, similarity_join
from lakeshore.llm.storage import Workspace


def all_pairs(texts: list[str]) -> tuple[list[int], list[int]]:
    """Links and smallest connected index of every text, by brute force."""
    grams = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.lower().split() for t in texts)]
    linked = [[i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(grams)] for i, a in enumerate(grams)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i]] + [label[j] for j, x in enumerate(row) if x]) for i, row in enumerate(linked)]
    return [sum(row) for row in linked], label


@pytest.mark.parametrize("block_docs", [1000, 4])
def test_links_and_classes_equal_those_of_all_pairs(spark, monkeypatch, block_docs):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block_docs)
    texts = []
    for group in range(6):
        base = prose(group, 120)
        for copy in range(9):
            words = list(base)
            for k in range(copy % 5):  # up to four changed words: similarity from 1 down to below the threshold
                words[10 + 25 * k] = f"changed{group}x{copy}x{k}"
            texts.append(" ".join(words))
    texts += [" ".join(prose(100 + i, 50)) for i in range(20)]
    links, label = all_pairs(texts)
    got = {r["doc_id"]: r for r in similarity_join(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert [got[i]["n_links"] for i in range(len(texts))] == links
    assert [got[i]["class_id"] for i in range(len(texts))] == label


def test_links_count_once_where_blocks_stay_empty(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NGRAMS", 40)
    texts = [" ".join([*prose(i // 2, 100), f"end{i}"]) for i in range(12)]  # six pairs, each in a cluster of about five blocks
    got = similarity_join(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in got) == [(i, i - i % 2, 1) for i in range(12)]


def test_odd_rows(odd_docs, no_docs):
    got = sorted((r["doc_id"], r["class_id"], r["n_links"], r["n_copies"]) for r in similarity_join(odd_docs).where("doc_id IS NOT NULL").collect())
    assert got == [(0, 0, 0, 1), (1, 1, 0, 1), (2, 2, 0, 1), (3, 3, 0, 1), (4, 4, 0, 1), (5, 5, 1, 2), (6, 5, 1, 2), (7, 7, 0, 1),
                   (20, 20, 1, 2), (20, 20, 1, 2)]
    stays = sorted(r["doc_id"] for r in drop_near_duplicates(odd_docs).where("doc_id IS NOT NULL").collect())
    assert stays == [0, 1, 2, 3, 4, 5, 7, 20]
    assert drop_near_duplicates(odd_docs).where("doc_id IS NULL").count() == 1
    assert drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert similarity_join(no_docs).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 150)] + [(7, 7), (200, 201), (202, 201), (None, 3)]
    found = components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test")).collect()
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)} | {201: 200, 202: 200}
    assert {r["node"]: r["component"] for r in found} == expected
    assert len(found) == len(expected)


def test_bands_reach_the_recall():
    bands, rows_ = choose_bands(0.8, 0.998, 192)
    assert bands * rows_ <= 192
    assert 1 - (1 - 0.8**rows_) ** bands >= 0.998
    with pytest.raises(ValueError, match="recall"):
        choose_bands(0.1, 0.999, 4)
