"""The corpus operators against brute force, on small rows made for the tests."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pitchflow.llm import bpe, decontaminate, language_model, main_text, near_duplicates, personal_data, shard, spelling, token_counts, toxicity
from pitchflow.llm.texts import SPACED, Words

WORDS = [f"w{i}" for i in range(60)]


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies, repeats, nulls, blanks, one long text, and a clashing column."""
    long, other = _text(1, 4000), _text(2, 80)
    texts = [None, "", " \n\t ", "One", "one", other, other + " end", other.replace("w3 ", "x ", 1), long, long + " more", "é ü " * 5, *[_text(k, 30) for k in range(10, 30)]]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 2}", 7) for i, t in enumerate(texts)]
    rows += [rows[5], (None, other, "s0", 7), (None, None, None, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def _expected_groups(rows):
    """Groups by comparing all pairs."""
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := _words(r.text)) else set() for r in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    lowest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    return [(r.doc_id, len(s), lowest[g]) for r, s, g in zip(rows, sets, group)]


def test_near_duplicates_equal_all_pairs(docs, empty):
    got = [tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, _expected_groups(docs.select("doc_id", "text").collect())))
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {3, 5, 8} and not {r.doc_id for r in kept.collect()} & {4, 6, 9}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_around_the_threshold(spark):
    """Many copies of one text with a few words changed, so that some pairs link and others just don't."""
    base, rng = _text(3, 200).split(), np.random.default_rng(4)
    rows = []
    for i in range(160):
        words = list(base)
        for at in rng.choice(200, i % 8, replace=False):
            words[at] = f"new{i}"
        rows.append((i, " ".join(words)))
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    want = _expected_groups(made.collect())
    assert 3 < len({g for _, _, g in want}) < 150
    assert sorted(tuple(r) for r in near_duplicates.near_duplicate_groups(made).collect()) == sorted(want)


def test_near_duplicates_of_a_common_ngram_are_dealt_out(spark, monkeypatch):
    """No search holds a whole large group: here near copies, and other texts that share a passage with them."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4, raising=False)
    search, largest = near_duplicates._search, []

    def watched(rows, *options):
        largest.append(rows.groupBy("ngram").count().agg(F.max("count")).first()[0] or 0)
        return search(rows, *options)

    monkeypatch.setattr(near_duplicates, "_search", watched)
    base, rng = _text(3, 60).split(), np.random.default_rng(4)
    texts = []
    for i in range(150):
        words = list(base)
        for at in rng.choice(np.arange(8, 60), i % 6, replace=False):
            words[at] = f"new{i}"
        texts.append(" ".join(words if i % 3 else words[: 20 + i // 3]))
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    want = _expected_groups(made.collect())
    assert sorted(tuple(r) for r in near_duplicates.near_duplicate_groups(made).collect()) == sorted(want)
    assert 4 < max(largest) <= 16


def test_near_duplicate_search_skips_connected_texts():
    """A search lists no text of the searching one's own part, however many there are."""
    sizes, counts, parts = np.full(500, 64), np.ones((500, 64), np.int64), np.repeat([7, 9], [499, 1])
    tree = near_duplicates.CountTree(sizes, counts, parts)
    assert tree.within_reach(64, counts[0], 7).tolist() == [499] and len(tree.within_reach(64, counts[0], 9)) == 499


def test_tokens_equal_the_reference_encoder(docs, empty):
    pairs = bpe.BytePairs(bpe.vocabulary_path())
    known = tiktoken.Encoding("own", pat_str=bpe.PIECES, mergeable_ranks=pairs.ranks, special_tokens={})
    odd = ["ab" * 700, "!" * 900, " " * 600 + "x", "<|endoftext|>", "\U0001f600é"]
    ids, bounds = pairs.encode(odd)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [known.encode_ordinary(t) for t in odd]
    back = bpe.decode_ids(bpe.encode_texts(docs)).collect()
    assert all(r.ids == known.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode() for r in back)
    counted = token_counts.count_section_tokens(docs).collect()
    assert all(sum(s.n_tokens for s in r.sections) == r.n_tokens == len(known.encode_ordinary(r.text or "")) for r in counted)
    assert bpe.encode_texts(empty).count() == token_counts.count_section_tokens(empty).count() == 0


def test_crossing_tokens_follow_the_rule():
    starts, ends, parts = np.array([0, 2, 6]), np.array([2, 6, 7]), np.array([[0, 3], [3, 6]])
    assert token_counts.attribute(starts, ends, parts, "first").tolist() == [0, 0, -1]
    assert token_counts.attribute(starts, ends, parts, "most").tolist() == [0, 1, -1]


def test_test_passages(spark, docs, empty, monkeypatch):
    passage = _text(1, 4000).split()[100:115]
    items = spark.createDataFrame([(1, " ".join(passage).upper()), (2, "one"), (3, None), (4, " ")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_test_passages(docs, items).collect() if r.doc_id is not None}
    assert found[8].items == ["1"] and found[8].n_hit >= 15 and found[3].items == ["2"] and found[0].n_words == 0
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    blocks = {r.doc_id: r for r in decontaminate.find_test_passages(docs, items).collect() if r.doc_id is not None}
    assert all((blocks[k].n_hit, blocks[k].items) == (found[k].n_hit, found[k].items) for k in found)
    clean = decontaminate.decontaminate(docs, items)
    assert clean.columns == docs.columns and not {3, 4, 8, 9} & {r.doc_id for r in clean.collect()}
    assert decontaminate.decontaminate(docs, items, remove="spans").count() == docs.count()
    assert decontaminate.find_test_passages(empty, items).count() == 0


def test_shards_are_even_and_mixed(docs, empty):
    rows = shard.assign_shards(docs, 4).collect()
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(4)]
    assert len(rows) == docs.count() and all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    for source in {r.source for r in rows}:
        share = [sum(r.source == source and r.shard == k for r in rows) for k in range(4)]
        assert max(share) - min(share) <= 2
    assert shard.assign_shards(empty, 4).count() == 0


def test_personal_data(spark, empty):
    """All numbers and addresses are made up for the test."""
    texts = ["a@b@c.d x", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111-1111 1111", "4111 1111 1111 1112", "é +1 (972) 555-5545 or", "1" * 9000, "a@" + "b." * 9000 + "c", None, ""]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    got = [[(personal_data.KINDS[s.kind], s.start, s.end) for s in r.strict] for r in rows]
    assert got == [[("email", 2, 7)], [("ip", 0, 7), ("ip", 8, 15)], [], [("card", 0, 19)], [], [("phone", 2, 19)], [], [("email", 0, 18003)], [], []]
    assert personal_data.find_personal_data(empty).count() == 0


def test_personal_data_in_common_forms(spark):
    """All numbers and addresses are made up for the test."""
    found = ["call 01715550123", "call 1-800-555-0199", "my mobile is 01715550124.", "login from 2001:db8::1", "host fe80::1:2", "call (030) 123 4567", "tel 555-010-9999", "host 2001:db8:0:1:1:1:1:1", "mail me: jo.li (at) mail (dot) example"]
    other = ["order 01715550123", "invoice no 5550109999", "item 1::2", "std::vector", "on 2019-05-12", "total 1-800-555-0199"]
    texts = spark.createDataFrame(list(enumerate(found + other)), "doc_id long, text string")
    rows = [r.text for r in personal_data.mask_personal_data(texts).orderBy("doc_id").collect()]
    assert rows[: len(found)] == ["call [phone]", "call [phone]", "my mobile is [phone].", "login from [ip]", "host [ip]", "call [phone]", "tel [phone]", "host [ip]", "mail me: [email]"]
    assert rows[len(found) :] == other


def test_language_model_counts(docs, empty):
    scored = language_model.score_texts(docs.withColumn("copy", F.col("text")), F.col("doc_id") % 5 != 1).collect()
    train = [r.text for r in docs.collect() if r.doc_id is not None and r.doc_id % 5 != 1]
    known = {w for t in train for w in _words(t)}
    assert all(r.n_known == 1 + sum(w in known for w in _words(r.copy)) for r in scored)
    assert {r.train_tokens for r in scored} == {sum(len(_words(t)) + 1 for t in train)}
    assert len(scored) == docs.count() and all(r.score <= 0 and np.isfinite(r.score) for r in scored)
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_language_model_reads_across_words(spark):
    """The same known words in a learnt order are likelier than in another, and a repeat costs less than its first time."""
    verse = " ".join(WORDS)
    texts = [*[verse] * 20, " ".join(WORDS[::-1]), "qxzj kvwy " * 2, "qxzj kvwy " * 40]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    r = {r.doc_id: r for r in language_model.score_texts(made, F.col("doc_id") < 19).collect()}
    assert r[19].base_score == pytest.approx(r[20].base_score) and r[19].score > 0.5 * r[20].score
    assert r[22].bits_per_byte < 0.9 * r[21].bits_per_byte


def test_a_null_text_alone_in_its_task(spark):
    """A task may get only a few bytes, or none, to learn from and to score."""
    made = spark.createDataFrame([(0, None), (1, ""), (2, "a b"), (3, "a b")], "doc_id long, text string")
    r = {r.doc_id: r for r in language_model.score_texts(made.repartitionByRange(4, "doc_id"), F.col("doc_id") != 3).collect()}
    assert [r[i].n_tokens for i in range(4)] == [1, 1, 3, 3] and r[0].score == r[1].score > r[2].score == r[3].score
    # Five training tokens of three kinds, three of them ends.
    assert r[2].base_score == pytest.approx(sum(np.log10((n + 0.5) / (5 + 0.5 * 4)) for n in (1, 1, 3)))


def test_text_probabilities_follow_the_definition():
    """Each bit mixed by itself, one text after another, gives what reading side by side gives."""
    texts = [b"One two  two", None, b" a b ", "\u00e9t\u00e9 one two".encode(), b"two one " * 30]
    rows = 1 << 14
    counts = np.zeros((spelling.PREDICTORS, rows, 16), np.int64)
    spelling.count_halves(texts, counts)
    speller, want = spelling.Speller(np.stack([spelling.log_odds(c) for c in counts])), []
    for text in texts:
        s = spelling.Spelled(Words([text], SPACED))
        assert s.bytes.tobytes() == " ".join(_words((text or b"").decode())).encode() + b"\n"
        weights, total = {}, 0.0
        for i, byte in enumerate(s.bytes.tolist()):
            last = [np.array([s.bytes[i - k] + 1 if i >= k else 0], np.uint32) for k in range(1, spelling.ORDERS[-1] + 1)]
            cells = spelling._cells(last, s.word[i : i + 1], s.pair[i : i + 1], s.bytes[i : i + 1], rows)
            for place in range(8):
                half = byte >> 4 if place < 4 else byte & 15
                node, bit = (16 | half) >> (4 - place % 4), half >> (3 - place % 4) & 1
                x = np.array([speller.odds[k][cells[k, place // 4, 0] + node] for k in range(spelling.PREDICTORS)], float) / spelling.STEPS
                w = weights.setdefault((place, sum(x[k] != 0 for k in spelling.GATES)), np.full(len(x), spelling.START))
                p = 1 / (1 + np.exp(-np.clip(w @ x, -10, 10)))
                total += np.log10(p if bit else 1 - p)
                w += spelling.RATE * (bit - p) * x
        want.append(total)
    assert speller.log10([spelling.Spelled(Words(texts[:2], SPACED)), spelling.Spelled(Words(texts[2:], SPACED))]) == pytest.approx(want, rel=1e-3)


def test_toxicity_on_held_out_texts(spark, docs, empty):
    """Made-up words stand for insults."""
    texts = [_text(100 + i, 40) + (f" {('grr', 'bah', 'pfft')[i % 3]} " if i % 2 else " ") + _text(500 + i, 40) for i in range(240)]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(made, labels, F.col("doc_id") % 4 != 3).where("doc_id >= 0").collect()
    held_out = [r for r in scored if r.doc_id % 8 in (3, 7, 0, 4)]
    assert sum(r.predicted == r.doc_id % 2 for r in held_out) > 0.9 * len(held_out)
    assert toxicity.score_toxicity(docs, labels.limit(0), F.lit(True)).where("predicted = 1").count() == 0
    assert toxicity.score_toxicity(empty, labels, F.lit(True)).count() == 0


def test_toxicity_with_a_repeated_id(spark, monkeypatch):
    """Copies of one labelled text don't crowd out the others; a made-up word stands for an insult."""
    monkeypatch.setattr(toxicity, "SAMPLE", 20)
    rows = [(0, _text(0, 40))] * 200 + [(i, _text(i, 40) + (" grr" if i % 2 else "")) for i in range(1, 40)]
    made = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(made, labels, F.lit(True)).where("doc_id > 0").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in scored) > 0.9 * len(scored)


def test_main_text_of_pages(spark):
    chain = main_text.trained()
    pages = [(np.array([main_text.features(b) for b in main_text.blocks(p)]), y) for p, y in main_text.labelled_pages(100, seed=7) if y]
    assert sum(int((np.array(chain.decode(x)) == y).sum()) for x, y in pages) > 0.97 * sum(len(y) for _, y in pages)
    page = "<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>x  &lt; y<script>z()</script></article><footer>c</footer>"
    got = main_text.extract_main_text(spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")).orderBy("page_id").collect()
    assert [(r.text, r.n_chars) for r in got] == [("A & B\nx < y", 11), ("", 0), ("", 0)]


def test_vocabulary_folder_is_given():
    assert os.path.exists(bpe.vocabulary_path())
