"""Topic word counts, audits, consumer positions and stored counters."""

from __future__ import annotations

import os

from collections import Counter

import pytest

from rivulet.operators import counters, words
from rivulet.plans import messages
from rivulet.plans import messages_sql as Q
from rivulet.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, rows_of

ORACLES = [
    ("document_word_count", Q.DOCUMENT_WORD_COUNT_SQL),
    ("topic_offset_audit", Q.TOPIC_OFFSET_AUDIT_SQL),
    ("duplicate_captures", Q.DUPLICATE_CAPTURES_SQL),
    ("producer_retries", Q.PRODUCER_RETRIES_SQL),
    ("late_records", Q.LATE_RECORDS_SQL),
    ("payload_quarantine", Q.PAYLOAD_QUARANTINE_SQL),
    ("committed_positions", Q.COMMITTED_POSITIONS_SQL),
    ("consumer_group_lag", Q.CONSUMER_GROUP_LAG_SQL),
    ("counter_read", Q.COUNTER_READ_SQL),
    ("counter_dedupe", Q.COUNTER_DEDUPE_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def topic_py(spark, sf001):
    """Distinct wordstream records as Python rows, keyed by (topic, partition, offset)."""
    dump = read_table(spark, sf001, "topic_records").collect()
    seen = {}
    for r in dump:
        seen.setdefault((r.topic, r.partition, r.offset), r)
    return seen


def _texts(topic_py, topic="wordstream"):
    for (t, p, o), r in topic_py.items():
        if t == topic:
            yield p, o, None if r.value is None else bytes(r.value).decode("utf-8", "replace")


def test_word_count_matches_python(spark, sf001, topic_py):
    want = Counter()
    for _, _, text in _texts(topic_py):
        if text is not None:
            want.update(text.split(" "))
    got = dict(rows_of(messages.word_count(spark, sf001)))
    assert got == dict(want)
    assert "" in got


def test_message_tokens_rebuild_text(spark, sf001, topic_py):
    toks = messages.message_tokens(spark, sf001).collect()
    by_rec = {}
    for r in toks:
        by_rec.setdefault((r.partition, r.offset), []).append((r.pos, r.word))
    for p, o, text in _texts(topic_py):
        if text is None:
            assert (p, o) not in by_rec
        else:
            assert " ".join(w for _, w in sorted(by_rec[(p, o)])) == text


def test_decode_payload_roundtrip(spark, sf001, topic_py):
    got = {(r.topic, r.partition, r.offset): r.text
           for r in messages.decode_payload(spark, sf001).collect()}
    assert len(got) == len(topic_py)
    for k, r in topic_py.items():
        want = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        assert got[k] == want


def test_top_words_order(spark, sf001):
    full = sorted(rows_of(messages.word_count(spark, sf001)), key=lambda r: (-r[1], r[0]))[:20]
    got = messages.top_words(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 21))
    assert [(r.word, r["count"]) for r in got] == full


def test_whitespace_runs(spark, sf001, topic_py):
    want = Counter()
    for _, _, text in _texts(topic_py):
        if text is not None:
            want.update(w for w in __import__("re").split(r"[ \t\n\r\x0b\x0c]+", text) if w)
    assert dict(rows_of(messages.word_count_whitespace_runs(spark, sf001))) == dict(want)


def test_hourly_sums_to_total(spark, sf001):
    hourly = messages.hourly_word_count(spark, sf001)
    total = dict(rows_of(messages.word_count(spark, sf001)))
    summed = Counter()
    for r in hourly.collect():
        assert r.window_start.minute == 0 and r.window_start.second == 0
        summed[r.word] += r["count"]
    assert dict(summed) == total


def test_approx_distinct_within_bounds(spark, sf001):
    total = messages.word_count(spark, sf001)
    exact = total.count()
    tokens = total.groupBy().sum("count").first()[0]
    row = messages.approx_distinct_words(spark, sf001).first()
    assert abs(row.distinct_words - exact) <= 0.05 * exact
    assert row.tokens == tokens


def test_approx_top_words_guarantees(spark, sf001):
    counts = dict(rows_of(messages.word_count(spark, sf001)))
    n = sum(counts.values())
    got = dict(rows_of(messages.approx_top_words(spark, sf001)))
    assert len(got) <= 100
    for w, c in counts.items():
        if c > 0.015 * n:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.005 * n
        assert abs(est - counts[w]) <= 0.005 * n


def test_heavy_words_over_small_partitions(spark):
    rows = [("a",)] * 50 + [("b",)] * 30 + [(f"w{i}",) for i in range(40)]
    recs = spark.createDataFrame(rows, "value string").repartition(7).selectExpr("cast(value as binary) as value")
    assert dict(rows_of(words.approx_top_words(recs, report_share=0.1))) == {"a": 50, "b": 30}


@pytest.mark.parametrize("name,sql", ORACLES)
def test_against_duckdb(spark, sf001, con, name, sql):
    assert_same_rows(getattr(messages, name)(spark, sf001), con, sql)


@pytest.mark.parametrize("name,sql", ORACLES)
def test_odd_rows_against_duckdb(spark, data_dir, name, sql):
    """The same checks on the small copy with nulls, repeated rows and keys."""
    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    assert_same_rows(getattr(messages, name)(spark, odd), duck(odd), sql)


def test_late_records_small_blocks(spark, sf001, con):
    from rivulet.operators import topic_audit
    recs = messages.word_records(spark, sf001, columns=("timestamp",))
    assert_same_rows(topic_audit.late_records(recs, block_size=64), con, Q.LATE_RECORDS_SQL)


def test_preview_first_twenty(spark, sf001, topic_py):
    want = sorted((p, o, t) for p, o, t in _texts(topic_py))[:20]
    got = [tuple(r) for r in messages.preview_records(spark, sf001).orderBy("partition", "offset").collect()]
    assert got == want


def test_counter_upsert_is_idempotent(spark, sf001, con, topic_py):
    got = dict(rows_of(messages.counter_upsert_batch(spark, sf001)))
    want = Counter(dict(con.execute(Q.COUNTER_READ_SQL).fetchall() and
                        [(w, c) for w, c, _ in con.execute(Q.COUNTER_READ_SQL).fetchall()]))
    import datetime
    day = datetime.date(2026, 5, 5)
    for (t, p, o), r in topic_py.items():
        if t == "wordstream" and r.value is not None and \
                r.timestamp.astimezone(datetime.timezone.utc).date() == day:
            want.update(bytes(r.value).decode("utf-8", "replace").split(" "))
    assert got == dict(want)


def test_counter_read_odd_rows(spark):
    # Duplicate documents, null words and null counts.
    stored = spark.createDataFrame(
        [("1", "a", 2, None), ("2", "a", None, None), ("3", None, 5, None), ("4", " a", 1, None),
         ("5", "", None, None)], "_id string, word string, count long, updated_at timestamp")
    assert rows_of(counters.counter_read(stored)) == sorted(
        [(" a", 1, 1), ("", 0, 1), ("a", 2, 2)], key=repr)
    dd = rows_of(counters.counter_dedupe(stored))
    assert ("1", "a", 2, None) in dd and ("3", None, 5, None) in dd and ("5", "", None, None) in dd
