"""Line dedup, the filter audit and spelling variants against brute force, on small rows made for the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from pitchflow.llm import filter_audit, spelling_variants
from pitchflow.llm.cuckoo import CuckooFilters
from pitchflow.llm.line_dedup import LineIndex
from pitchflow.session import scratch_path

LINES = ["A shared line", " a SHARED line\t", "short", "an only line", "another shared line", "", "éééééééééé", "the same twice", "the same twice"]


def _kept(rows):
    """Each document's lines that no smaller id holds; a missing id comes last."""

    def key(line):
        return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})

    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)], key=lambda h: (h is None, h)) == i]
        out.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    rows = [(i, "\n".join(rng.choice(LINES, i % 7)) + f"\nown line of {i}") for i in range(60)]
    return [*rows, (60, None), (61, ""), (62, "\n\n"), (None, "A shared line\nonly without an id"), (None, "only without an id"), rows[3]]


def test_lines_come_back_when_documents_go(spark, texts, monkeypatch):
    """Documents come in two changes, some go again, and the index is opened anew."""
    monkeypatch.setattr("pitchflow.llm.line_dedup.SHARD", 40)
    columns = "doc_id long, text string"
    docs = spark.createDataFrame(texts, columns).repartition(3)
    folder = scratch_path(spark, "test-lines")
    index = LineIndex(spark, folder, new=True)
    index.add(docs.where("doc_id >= 20"))
    index.add(docs.where("doc_id < 20 OR doc_id IS NULL"))

    def kept(rows):
        made = LineIndex(spark, folder).drop_shared_lines(spark.createDataFrame(rows, columns))
        return sorted(map(tuple, made.collect()), key=repr)

    assert kept(texts) == _kept(texts)
    gone = [0, 1, 2, 3, 5, 8, 30, 999]
    index.remove(spark.createDataFrame([(i,) for i in gone], "doc_id long"))
    left = [r for r in texts if r[0] not in gone]
    assert kept(left) == _kept(left)
    index.add(spark.createDataFrame(texts[1:3], columns))
    again = [*left, *texts[1:3]]
    assert kept(again) == _kept(again)


def test_lines_of_an_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "one shared line", 5, "x"), (2, "one shared line", 6, "y")], "doc_id long, text string, n_lines int, key string")
    index = LineIndex(spark, scratch_path(spark, "test-lines"), new=True)
    index.add(docs.limit(0))
    assert index.drop_shared_lines(docs.limit(0)).count() == 0
    index.add(docs)
    made = index.drop_shared_lines(docs)
    assert made.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert sorted(map(tuple, made.collect())) == [(1, "one shared line", "x", 1, 0), (2, "", "y", 1, 1)]


def test_cuckoo_filters_never_miss():
    values = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    filters = CuckooFilters(256)
    for part in np.split(values, 5):
        filters.add(part)
    assert len(filters.tables) > 1 and filters.find(values).all()
    filters.remove(values[:2500])
    assert filters.find(values[2500:]).all() and filters.find(values[:2500]).mean() < 0.01
    stored = CuckooFilters(256)
    stored.load(filters.to_bytes())
    assert stored.find(values[2500:]).all()


def test_filter_audit_equals_its_sql(spark):
    """Two languages and a missing one, texts on both sides of each limit, repeats and odd labels."""
    long = " ".join(f"w{i}" for i in range(200))
    texts = [None, "", long, long + " x", "a " * 400, long + " $", "ABC " * 100, long.upper(), long, "", "É" * 300, long + "|", "a\x0bb"]
    docs = spark.createDataFrame([(i, t, [None, "en", "de"][i % 3]) for i, t in enumerate(texts * 2)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(2, 20)] + [(20, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.corpus_failures(docs, labels), "ABCDE", "lang", ["good", "toxic"])
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    con.register("labels", labels.toPandas())
    want = con.execute(filter_audit.FILTER_AUDIT_SQL)
    columns = [c[0] for c in want.description]
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(want.fetchall())
    assert got.count() == 3 * 120 * 5
    assert filter_audit.audit_filters(filter_audit.corpus_failures(docs.limit(0), labels), "ABCDE", "lang").count() == 0


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_all_pairs(spark, monkeypatch):
    """Random words over few letters, so that many are near each other, with subtrees searched in parts."""
    monkeypatch.setattr(spelling_variants, "PART", 15)
    rng = np.random.default_rng(2)
    words = {"".join(rng.choice(list("etabzé"), rng.integers(5, 9), p=[0.3, 0.3, 0.1, 0.1, 0.1, 0.1])) for _ in range(400)}
    counts = {w: int(5 ** rng.uniform(0.5, 4)) for w in words} | {"q" * 3000: 5, "q" * 2999: 30}
    counts |= {"vvvvvv" + "w" * k: 5 * 6**k for k in range(6)}
    texts = [(f"{w.upper() if w.isascii() else w}, " * n,) for w, n in counts.items()]
    got = spelling_variants.spelling_variants(spark.createDataFrame([*texts, (None,), ("",)], "text string").repartition(4))

    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if v != w and _one_apart(v, w)] for w in kept}
    form = {}
    for w in kept:
        best = min(near[w], key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= 5 * kept[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert root("vvvvvv") == "vvvvvvwwwww"
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
