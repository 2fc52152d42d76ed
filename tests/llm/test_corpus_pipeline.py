"""The whole corpus pipeline on small tables made for the test, with odd rows and clashing columns."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken
import tiktoken.load

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from pitchflow.llm import bpe

WORDS = [f"w{i}" for i in range(60)]


def _text(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_pipeline_keeps_what_it_should(spark, tmp_path):
    """A made-up word stands for an insult; addresses and passages are made up too."""
    texts = {i: _text(i) + (" grr " if i % 2 else " ") + _text(1000 + i) for i in range(240)}
    passage = " ".join(f"q{i}" for i in range(12))
    texts |= {300: texts[0], 302: texts[2] + " more", 304: f"{_text(304)} {passage} {_text(305)}", 306: f"{_text(306)} write to ann@example.org {_text(307)}"}
    texts |= {308: None, 310: "", 312: " \n "}
    rows = [(i, t, "en", "s", len(t or ""), "x", i) for i, t in texts.items()]
    rows += [rows[4], (None, _text(400), None, None, None, None, None), (None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, b string, c long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", f"{passage} q99"), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in out]
    clean, toxic = {i for i in range(240) if i % 2 == 0}, {i for i in range(240) if i % 2}
    assert len(clean - set(ids)) < 12 and len(toxic & set(ids)) < 12
    assert {308, 310, 312, 306} <= set(ids) and not {300, 302, 304} & set(ids)
    assert ids.count(4) == 1 and ids.count(None) == 2

    name = bpe.vocabulary_path()
    encoding = tiktoken.Encoding("test", pat_str=bpe.PIECES, mergeable_ranks=tiktoken.load.load_tiktoken_bpe(name), special_tokens={})
    decoded = {r.doc_id: encoding.decode(r.ids or []) for r in out if r.doc_id is not None}
    assert "example.org" not in decoded[306] and decoded[306].startswith(texts[306][:100])
    assert decoded[4] == texts[4] and decoded[310] == "" and decoded[312] == " \n "
