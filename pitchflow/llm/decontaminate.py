"""Finding and removing passages of test sets in training documents.

The test items' word n-grams are broadcast as a hash set. Each task slides a window over the
words of its documents, looks its hashes up, compares the words of every hit, and marks the
words that lie in a hit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.llm.texts import ALPHANUMERIC, Words, doc_sums, with_text_results
from pitchflow.session import read_table, shared_dir

#: Words in an n-gram; a test item with fewer words is one n-gram as a whole.
WINDOW = 10
#: Test items are broadcast in blocks of about this many bytes of text.
BLOCK_BYTES = 32_000_000

_STEP = np.uint64(0x100000001B3)
RESULTS = "n_words long, n_hit long, items array<string>, hits array<struct<start:long,end:long>>"


class NgramSet:
    """The n-grams of test items, looked up by hash."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int = WINDOW):
        words = Words([text for _, text in items], ALPHANUMERIC)
        self.window, self.items = window, {}
        hashes: dict[int, set[int]] = {}
        for d, (item, _) in enumerate(items):
            low, high = int(words.first[d]), int(words.first[d + 1])
            n = min(window, high - low)
            for i in range(low, high - n + 1 if n else low):
                gram = b" ".join(words.word(j) for j in range(i, i + n))
                self.items.setdefault(gram, set()).update([] if item is None else [item])
                hashes.setdefault(n, set()).add(int(_gram_hashes(words.hashes[i : i + n], n)[0]))
        self.hashes = {n: np.array(sorted(h), np.uint64) for n, h in sorted(hashes.items())}
        self.seen = {n: np.zeros(1 << 20, bool) for n in self.hashes}
        for n, h in self.hashes.items():
            self.seen[n][h >> np.uint64(44)] = True


def _gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words."""
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out *= _STEP
        out += words[k : len(words) - n + 1 + k]
    return out


def find_hits(texts: list[bytes | None], grams: NgramSet) -> list[pa.Array]:
    """The columns ``RESULTS`` of each text; ``hits`` are byte ranges from its start."""
    words = Words(texts, ALPHANUMERIC)
    n_words, edges = len(words.starts), np.zeros(len(words.starts) + 1, np.int64)
    found: list[set[str]] = [set() for _ in texts]
    for n, known in grams.hashes.items():
        if n_words < n:
            continue
        h = _gram_hashes(words.hashes, n)
        at = np.flatnonzero(grams.seen[n][h >> np.uint64(44)])
        at = at[known[np.minimum(np.searchsorted(known, h[at]), len(known) - 1)] == h[at]]
        docs = np.searchsorted(words.first, at, side="right") - 1
        for i, d in zip(at.tolist(), docs.tolist(), strict=True):
            if i + n <= words.first[d + 1]:
                items = grams.items.get(b" ".join(words.word(j) for j in range(i, i + n)))
                if items is not None:
                    found[d] |= items
                    edges[i] += 1
                    edges[i + n] -= 1
    hit = np.cumsum(edges[:-1]) > 0
    runs: list[list[dict]] = [[] for _ in texts]
    for d in np.flatnonzero(doc_sums(hit, words.first)).tolist():
        low, high = words.first[d], words.first[d + 1]
        change = np.diff(np.concatenate([[0], hit[low:high].astype(np.int8), [0]]))
        for s, e in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1), strict=True):
            runs[d].append({"start": int(words.starts[low + s] - words.begins[d]), "end": int(words.ends[low + e - 1] - words.begins[d])})
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return [
        pa.array(np.diff(words.first), pa.int64()),
        pa.array(doc_sums(hit, words.first), pa.int64()),
        pa.array([sorted(x) for x in found], pa.list_(pa.string())),
        pa.array(runs, spans),
    ]


def find_test_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Add to each document what it shares with test items.

    ``items`` has the columns ``item_id`` and ``text``. Adds ``n_words``, ``n_hit`` (words inside
    a shared n-gram), ``items`` (ids, as sorted strings, of the items sharing one) and ``hits``
    (the shared passages as byte ranges). Words are runs of digits, letters and non-ASCII
    characters, with A-Z in lower case. A null or empty text has no words and no hits; an item
    without words matches nothing; an item without an id still marks words but isn't listed.
    Repeated documents and items give repeated, equal results. Input columns named like a result
    are replaced.

    Test items are broadcast up to ``BLOCK_BYTES`` at a time; a larger test set is scanned for in
    several passes over the documents, whose hits are then merged.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    parts = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b) for b in range(blocks)]
    if blocks == 1:
        return _scan(docs, _grams(spark, items, window), text_col)
    shared_dir(spark)
    names = ["n_words", "n_hit", "items", "hits"]
    out = docs.drop(*names).withColumns({"items": F.expr("array()").cast("array<string>"), "hits": F.lit(None).cast("array<struct<start:long,end:long>>")})
    for part in parts:
        before = out.withColumnsRenamed({"items": "_items", "hits": "_hits"})
        after = _scan(before, _grams(spark, part, window), text_col)
        out = after.withColumns(
            {
                "items": F.array_sort(F.array_union("items", "_items")),
                "hits": F.concat("hits", F.coalesce("_hits", F.expr("array()").cast("array<struct<start:long,end:long>>"))),
            }
        ).drop("_items", "_hits", "n_words", "n_hit").checkpoint()
    return out.mapInArrow(*_merged(out, text_col))


def _merged(df: DataFrame, text_col: str):
    """A function that joins overlapping hits and counts their words, and its result's schema."""
    from pyspark.sql import types as T

    counts = T.StructType.fromDDL("n_words long, n_hit long").fields
    rest = [f for f in df.schema.fields if f.name not in ("items", "hits")]
    last = [df.schema["items"], df.schema["hits"]]

    def run(batches):
        for batch in batches:
            n_words, n_hit, hits = [], [], []
            for text, spans in zip(batch.column(text_col).cast(pa.binary()).to_pylist(), batch.column("hits").to_pylist(), strict=True):
                words, merged = Words([text], ALPHANUMERIC), []
                for s in sorted(spans or [], key=lambda x: x["start"]):
                    if merged and s["start"] <= merged[-1]["end"] + 1:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(dict(s))
                n_words.append(len(words.starts))
                n_hit.append(sum(int(np.searchsorted(words.starts, m["end"]) - np.searchsorted(words.starts, m["start"])) for m in merged))
                hits.append(merged)
            made = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), batch.column("items"), pa.array(hits, batch.column("hits").type)]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in rest], *made], names=[*[f.name for f in rest], "n_words", "n_hit", "items", "hits"])

    return run, T.StructType([*rest, *counts, *last])


def _grams(spark: SparkSession, items: DataFrame, window: int) -> Broadcast:
    rows = [(r["item_id"], None if r["text"] is None else bytes(r["text"])) for r in items.collect()]
    return spark.sparkContext.broadcast(NgramSet(rows, window))


def _scan(docs: DataFrame, grams: Broadcast, text_col: str) -> DataFrame:
    return with_text_results(docs, text_col, RESULTS, lambda: lambda texts: find_hits(texts, grams.value))


def decontaminate(docs: DataFrame, items: DataFrame, text_col: str = "text", remove: str = "documents") -> DataFrame:
    """Remove what documents share with test items; the columns stay as they are.

    ``remove="documents"`` drops every document with a hit; ``remove="spans"`` cuts the shared
    passages out of the texts and keeps all documents. Documents without a hit are never changed.
    """
    found = find_test_passages(docs.withColumn("_text", F.col(text_col)).select("_text", F.struct(*docs.columns).alias("_row")), items, "_text")
    if remove == "documents":
        return found.where("n_hit = 0").select("_row.*")
    if remove != "spans":
        raise ValueError("remove is 'documents' or 'spans'")
    raw = F.col("_text").cast("binary")
    kept_from = F.transform("hits", lambda h: h["end"])
    pieces = F.zip_with(
        F.concat(F.array(F.lit(0).cast("long")), kept_from),
        F.concat(F.transform("hits", lambda h: h["start"]), F.array(F.length(raw).cast("long"))),
        lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")).cast("string"),
    )
    text = F.when(F.size("hits") > 0, F.array_join(pieces, "")).otherwise(F.col("_text"))
    return found.select(F.col("_row").withField(text_col, text).alias("_row")).select("_row.*")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is text of the benchmark, and of which items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_test_passages(docs, read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
