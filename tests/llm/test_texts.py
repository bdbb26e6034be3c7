"""Languages, packing, language model, mixing and HTML text on small rows and held-out rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm import katz
from rivulet.llm.html_text import extract_text, visible_text
from rivulet.llm.language_id import identify, predict_languages
from rivulet.llm.mixing import fit_rates, learn_domains, mix_documents, replay
from rivulet.llm.packing import pack_documents, window_cuts
from rivulet.llm.queries import packed_pieces
from rivulet.sources.tables import read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_languages_of_held_out_documents(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    held_out = F.col("doc_id") % 4 == 0
    rows = predict_languages(documents, ~held_out).where(held_out).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_language(spark):
    rows = spark.createDataFrame([(None, "a"), ("", "b"), ("12 !\n", "c"), ("word", "d"), ("word", "d")], "text string, lang_pred string")
    vector = {"en": [1.0] * 1024}
    assert [r.lang_pred for r in identify(rows, vector).collect()] == ["und"] * 3 + ["en"] * 2
    assert [r.lang_pred for r in identify(rows, {}).collect()] == ["und"] * 5


def test_checksums_of_packed_pieces(spark, scratch):
    texts = ["a b", None, "", "<|endoftext|> x", "word " * 3000, "é 漢字\n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(TOKENIZER)
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    rows = packed_pieces(spark, scratch).collect()
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id]) for r in rows)
    for doc, own in enumerate(ids):
        pieces = sorted((r.start, r.length) for r in rows if r.doc_id == doc)
        assert [p for p, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist() and sum(n for _, n in pieces) == len(own)


def brute_cost(places, fines, length):
    """The least cost over all ways to cut, by plain dynamic programming."""
    from rivulet.llm.packing import INNER_CUT, SEQUENCE

    at, best = [0, *places], [0]
    for j in range(1, len(at)):
        options = []
        for i in range(j):
            size = at[j] - at[i]
            if size <= length:
                whole = size & (size - 1) == 0 and size >= length >> 4
                options.append(best[i] + (0 if whole else length - size) + SEQUENCE)
            elif size <= 2 * length:
                options.append(best[i] + INNER_CUT + 2 * length - size + 2 * SEQUENCE)
        best.append(min(options) + fines[j - 1])
    return best[-1]


def test_window_cuts_are_the_cheapest():
    from rivulet.llm.packing import INNER_CUT, SEQUENCE

    draw = np.random.default_rng(5)
    for _ in range(60):
        places = np.cumsum(draw.integers(1, 30, 25))
        fines = draw.integers(0, 2, 25) * 3
        cuts = window_cuts(places, fines, 64)
        sizes = np.diff(cuts, prepend=0)
        assert sizes.max() <= 64 and cuts[-1] == places[-1]
        known = dict(zip(places.tolist(), fines.tolist(), strict=True))
        cost = sum((0 if s & (s - 1) == 0 and s >= 4 else 64 - s) + SEQUENCE for s in sizes.tolist())
        cost += sum(known.get(c, INNER_CUT) for c in cuts.tolist())
        assert cost <= brute_cost(places.tolist(), fines.tolist(), 64)


def test_packing_keeps_every_token(spark):
    rows = [(1, None), (2, ""), (None, "no id"), (3, "word " * 3000), (4, "One. Two.\nThree."), (4, "One. Two.\nThree.")]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), length=128).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.ids)))
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= 128
    assert sum(len(p.ids) for p in pieces if p.doc_id == 3) == next(p.doc_tokens for p in pieces if p.doc_id == 3)
    assert [p.ids for p in pieces if p.doc_id in (1, 2)] == [[0], [0]]
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def brute_backoff(texts, order):
    """Katz probabilities of single tokens by plain dictionaries, and the known words. A text is a list of words that ends in ""."""
    counts = [Counter() for _ in range(order + 1)]
    for words in texts:
        for i in range(len(words)):
            for k in range(1, min(order, i + 2) + 1):
                counts[k][tuple(["", *words][i + 2 - k:i + 2])] += 1
    total = counts[1].total()
    factors = [None] + [np.append(katz.discounts([list(c.values()).count(r) for r in range(7)]), 1) for c in counts[1:]]
    following = defaultdict(list)
    for c in counts[2:]:
        for gram in c:
            following[gram[:-1]].append(gram[-1])

    @cache
    def left(history):
        """The back-off weight of a history."""
        return ((1 - sum(prob(history, w) for w in following[history]))
                / (1 - sum(prob(history[1:], w) for w in following[history])))

    def prob(history, word):
        k = len(history) + 1
        count = counts[k][*history, word]
        if count:
            return count * factors[k][min(count, 6)] / ((counts[k - 1][history] if history else total) + 0.5)
        if not history:
            return 1 - sum(prob((), w) for w, in counts[1])
        return prob(history[1:], word) * (left(history) if history in following else 1)

    return prob, [w for w, in counts[1]]


def zipf_texts():
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{int(k)}" for k in draw.zipf(1.3, 40) % 300) for _ in range(120)]
    return [(i, t, i % 4 > 0) for i, t in enumerate([*texts, *texts[:10], "", "w1", "new"])]


def test_backoff_distributions_add_up_to_one():
    prob, words = brute_backoff([[*t.split(), ""] for _, t, train in zipf_texts() if train], 3)
    for history in ((), ("w1",), ("",), ("w1", "w1"), ("", "w1"), ("w2", "w1"), ("new", "w1")):
        assert abs(sum(prob(history, w) for w in [*words, "never seen"]) - 1) < 1e-9


def test_every_ngram_counts(spark, monkeypatch):
    rows = zipf_texts()
    table = spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(3)
    for order, group_tokens, range_tokens in ((3, 20, 700), (4, 100_000, 6_000_000)):
        monkeypatch.setattr(katz, "GROUP_TOKENS", group_tokens)
        monkeypatch.setattr(katz, "RANGE_TOKENS", range_tokens)
        prob, _ = brute_backoff([[*t.split(), ""] for _, t, train in rows if train], order)
        want = [sum(np.log10(prob(tuple(["", *words][max(0, i + 2 - order):i + 1]), words[i])) for i in range(len(words)))
                for words in ([*t.split(), ""] for _, t, _ in rows)]
        got = [r.score for r in katz.score_texts(table, F.col("train"), order=order).orderBy("doc_id").collect()]
        assert np.allclose(got, want)


def test_only_counts_move_to_the_slices(spark, monkeypatch):
    table = spark.createDataFrame(zipf_texts(), "doc_id long, text string, train boolean").repartition(3)
    monkeypatch.setattr(katz, "RANGE_TOKENS", 700)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = katz.score_texts(table, F.col("train"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert plan.count("SortMergeJoin") == 1 and plan.count("Exchange hashpartitioning") == 1
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("katz")]


def test_model_beats_unigrams_on_held_out_texts(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    held_out = F.col("doc_id") % 5 == 0
    rows = katz.score_texts(documents, ~held_out).where(held_out).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert all(r.score <= 0 for r in rows)


def test_unigram_scores_of_small_rows(spark):
    rows = spark.createDataFrame([(1, "a B a", True), (2, None, True), (3, "b c", False), (3, "b c", False)],
                                 "doc_id long, text string, train boolean")
    got = katz.score_texts(rows, F.col("train")).orderBy("doc_id").collect()
    count, total, distinct = {"a": 2, "b": 1, "c": 0, "": 2}, 5, 3
    want = [sum(np.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
            for words in (["a", "b", "a", ""], [""], ["b", "c", ""], ["b", "c", ""])]
    assert np.allclose([r.base_score for r in got], want)
    assert [r.n_known for r in got] == [4, 1, 2, 2] and all(np.isfinite(r.score) for r in got)
    assert katz.score_texts(rows.limit(0), F.col("train")).count() == 0
    untrained = katz.score_texts(rows, F.lit(False)).collect()
    assert all(np.isfinite(r.score) and r.n_known == 0 for r in untrained)


def test_rates_match_targets(spark):
    draw = np.random.default_rng(2)
    p = draw.dirichlet([0.3, 0.3, 0.3], 500)
    tokens = draw.integers(1, 100, 500)
    table = spark.createDataFrame([(int(t), x.tolist()) for t, x in zip(tokens, p, strict=True)], "tokens long, posteriors array<double>")
    rates = replay(p, fit_rates(table, [0.6, 0.3, 0.1]))
    totals = (tokens * rates) @ p
    assert rates.min() >= 0 and np.allclose(totals / totals.sum(), [0.6, 0.3, 0.1], atol=0.01)


def test_mixing_drops_an_unwanted_domain(spark):
    rows = [(i, f"plain text number {i} of many", "good") for i in range(60)] + [(i, f"vile text {i}", "bad") for i in range(60, 100)]
    rows += [(100, None, None), (101, "", "good")]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = {r.doc_id: r.copies for r in mix_documents(table, learn_domains(table, ["good", "bad"]), {"good": 1.0}).collect()}
    assert len(mixed) == 102 and all(mixed[i] >= 1 for i in range(60)) and not any(mixed[i] for i in range(60, 100))


def test_visible_text():
    page = """<title>no</title><style>p{}</style><h1>Head</h1><p>One <b>bold</b>er<p hidden>no<div style="display: none">no</div>
    <ol><li>a<li>b<ul><li>c</ul></ol><table><tr><th>k<th>value<tr><td>long key<td>1</table><pre>x\n  y</pre>
    <details><summary>sum</summary>no</details>1 < 2 &amp; 3<script>"</p>"</script>"""
    assert visible_text(page) == ("Head\n\nOne bolder\n\n1. a\n2. b\n   - c\n\nk         value\nlong key  1\n\nx\n  y\n\nsum\n1 < 2 & 3")


def test_only_attributes_hide():
    shown = ['title="a hidden gem in Paris"', 'class="nav hidden lg:flex"', "data-hidden=1", "alt='type=hidden'", 'style="backface-visibility: hidden"']
    hidden = ["hidden", 'HIDDEN=""', "class=a hidden", "style='color: red; display:none'", 'style="visibility: hidden"', "style=display:none"]
    assert [visible_text(f"<div {a}>text</div>") for a in shown] == ["text"] * len(shown)
    assert [visible_text(f"<div {a}>text</div>") for a in hidden] == [""] * len(hidden)
    assert visible_text('<details title="an open door"><summary>sum</summary>no</details>') == "sum"


def test_misplaced_parts_of_tables_and_heads():
    assert visible_text("<table><tr><form><td>a<td>b</form></tr><tr><td>long<td>c</table>") == "a     b\nlong  c"
    assert visible_text("<table><form><tr><td>a<td>b</tr></form></table>") == "a  b"
    assert visible_text("<table><caption>cap</caption>one<tr>two<td>cell</td><p>three</p></tr></table>") == "onetwo\n\nthree\ncap\ncell"
    assert visible_text("<head><title>x</title><p>Hello") == "Hello"
    assert visible_text("<html><head>\n<meta charset=utf-8><title>x</title>\nHello <b>you</b>") == "Hello you"


def test_odd_pages(spark):
    pages = ["", None, "<", "<p", "</p></div>text", "<div>" * 5000 + "deep", "<table><td>cell", "<!-- open", "<a href='x>y"]
    rows = extract_text(spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id int, html string, text string")).collect()
    assert [r.text for r in rows[:2]] == ["", ""] and rows[4].text == "text" and rows[5].text == "deep" and rows[6].text == "cell"
