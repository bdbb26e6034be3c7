"""Word hashes, connected components and the Jaccard join against brute force."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from rivulet.llm import ngram_join
from rivulet.operators.components import connected_components
from rivulet.llm.ngram_join import near_duplicates
from rivulet.llm.word_hashes import shingle_sets, word_hashes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_words_ignore_ascii_case_and_spacing():
    texts = pa.array(["A  b\tC", None, "", "a B c", "É b", "é b", "x" * 70_000, " \n"])
    hashes, bounds = word_hashes(texts)
    own = [hashes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert [len(w) for w in own] == [3, 0, 0, 3, 2, 2, 1, 0]
    assert own[0] == own[3] and own[4][0] != own[5][0] and own[4][1] == own[5][1]


def test_shingle_sets_are_distinct():
    values, bounds = shingle_sets(pa.array(["a a a a a a a", "a b", "b a", "", "a b c d e f"]), 5)
    assert bounds.tolist() == [0, 1, 2, 3, 3, 5]
    assert len(set(values.tolist())) == 5


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (7, 7), (200, 200)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100, 103: 100}


def test_join_finds_every_group(spark):
    draw = random.Random(3)
    base = [draw.choice("abcdefghijklmnopqrstuvwxyz") + str(draw.randrange(40)) for _ in range(120)]
    rows = [(0, None), (1, ""), (2, " \t"), (3, "one two"), (4, "One  two"), (5, "two one")]
    for i in range(10, 90):  # variants of one text with more and more changed words
        words = list(base)
        for _ in range(i % 9):
            words[draw.randrange(120)] = f"new{draw.randrange(1000)}"
        rows.append((i, " ".join(words)))
    rows += [(i, f"unlike{i} " * (i - 89)) for i in range(90, 100)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "1 as id", "'x' as component", "0 as n_shingles")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}
    assert got == groups(rows)


def test_common_footer_and_families_of_many_blocks(spark, monkeypatch):
    draw = random.Random(5)
    footer = " ".join(f"legal{i}" for i in range(30))
    base = [f"w{draw.randrange(60)}" for _ in range(90)]
    rows = []
    for i in range(150):
        words = list(base) if i % 3 else [f"own{draw.randrange(900)}" for _ in range(i % 40)]
        for _ in range(i % 5):
            words.insert(draw.randrange(len(words) + 1), f"new{draw.randrange(1000)}")
        rows.append((i, " ".join(words) + " " + footer))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "GLANCE", 1)
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 16)
    total = sum(len(shingles(t)) for _, t in rows)
    often = ngram_join.frequent_shingles(table, 5, total, 8)
    monkeypatch.setattr(ngram_join, "FREQUENT_PART", 1 / 16)
    assert len(often) > len(ngram_join.frequent_shingles(table, 5, total, 8)) >= 26
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}
    assert got == groups(rows)


def test_join_of_nothing_and_of_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "g h"), (6, "g h")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in got) == [(False, 5), (False, 5), (False, 5), (True, 5)]
