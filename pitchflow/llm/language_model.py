"""A language model that scores whole texts, learnt from the corpus itself.

Every bit of a text gets its probability from the context-mixing model of
:mod:`pitchflow.llm.spelling`, whose counts come from all training texts and whose weights adapt
along the text. For comparison each text also has a base score by smoothed word counts: frequent
words form a lexicon that every task knows, and rarer ones take their count from the full table,
which stays distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.llm.spelling import PREDICTORS, Spelled, Speller, count_halves, log_odds
from pitchflow.llm.texts import CHUNK_BYTES, SPACED, HashIndex, Words, chunks, doc_sums, most_frequent, summed_blocks, with_text_results
from pitchflow.session import read_table, shared_dir

#: Words that every task knows; all others are looked up by a join.
LEXICON = 200_000
#: Distinct words that a task collects before it hands them over.
HELD = 1_000_000
#: Bytes of texts that are read side by side.
SIDE_BY_SIDE = 3 * CHUNK_BYTES
#: Words for each task that counts bits, if there are more than the cluster's cores can share.
COUNTED = 20_000_000
#: Rows of each predictor's table, as powers of 2. They grow with the training words up to what every task can hold.
LEAST_ROWS, MOST_ROWS = 12, 19
#: Bytes of texts that are counted together; a task needs about a hundred times this memory.
COUNTED_BYTES = 250_000


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``hash`` and count ``n`` of every word of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            hashes, group = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
            return hashes, np.bincount(group, np.concatenate([n for _, n in held])).astype(np.int64)

        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            for low, high in chunks(texts, COUNTED_BYTES):
                held.append(np.unique(Words(texts.slice(low, high - low).to_pylist(), SPACED).hashes, return_counts=True))
                if sum(len(h) for h, _ in held) > HELD:
                    held = [merged()]
                    if len(held[0][0]) > HELD // 2:
                        yield _counted(*held.pop())
        if held:
            yield _counted(*merged())

    return docs.select(text_col).mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _counted(hashes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), pa.array(n)], names=["hash", "n"])


class Lexicon:
    """Frequent words as symbols 0, 1, ... by falling count; then one for other words."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.lexsort([hashes, -counts])
        self.counts, self.index = counts[order], HashIndex(hashes[order])
        self.other = len(counts)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        at = self.index.find(hashes)
        return np.where(at < 0, self.other, at)


def _speller(training: DataFrame, n_words: int) -> Speller:
    """The context-mixing model with the bits of all training texts."""
    rows = 1 << min(max(n_words.bit_length(), LEAST_ROWS), MOST_ROWS)

    def start():
        def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
            texts, table = batch.column(0).cast(pa.binary()), total.reshape(PREDICTORS, rows, 16)
            for low, high in chunks(texts, COUNTED_BYTES):
                count_halves(texts.slice(low, high - low).to_pylist(), table)

        return add

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [log_odds(np.frombuffer(c, np.int64).reshape(-1, 16)).tobytes() for c in batch.column("counts").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(found, pa.binary())], names=["block", "odds"])

    # Each task hands over a whole table, so few tasks have many texts each.
    tasks = max(training.sparkSession.sparkContext.defaultParallelism, n_words // COUNTED)
    blocks = summed_blocks(training, PREDICTORS * rows * 16, start, tasks, np.uint32).mapInArrow(odds, "block int, odds binary").toArrow()
    out = np.zeros(PREDICTORS * rows * 16, np.int8)
    for block, own in zip(blocks.column("block").to_pylist(), blocks.column("odds").to_pylist(), strict=True):
        out[block * len(own) : (block + 1) * len(own)] = np.frombuffer(own, np.int8)
    return Speller(out.reshape(PREDICTORS, rows, 16))


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text") -> DataFrame:
    """Score every row's whole text with a model learnt from the rows where ``learn`` is true.

    Words end at white space, A-Z count as lower case, and an end follows the last word; a null or
    empty text is only an end. Adds ``n_tokens`` (with the end), ``n_known`` (tokens that occur in
    the training texts), ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    counts alone), ``score`` (log10 probability by the model) and ``bits_per_byte`` (of the words
    and one separator for each). The text itself is left out; other columns stay, and those named
    like a result are replaced.
    Repeated rows are learnt from and scored as often as they occur.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    training = docs.where(F.coalesce(learn, F.lit(False))).select(text_col)
    counts = word_counts(training, text_col).checkpoint()
    n_docs = training.count()
    n_words, n_types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(counts.where("n > 1"), "n", LEXICON).select("hash", "n").toArrow()
    lexicon = Lexicon(top.column("hash").to_numpy().astype(np.uint64), top.column("n").to_numpy())
    least = int(lexicon.counts[-1]) if len(lexicon.counts) else 1 << 62
    rest = counts.where(F.col("n") < least)  # frequent words are all those with at least this count

    total, distinct = n_words + n_docs, n_types + (n_docs > 0)
    floor = total + 0.5 * (distinct + 1)
    base = np.log10((np.append(lexicon.counts, 0) + 0.5) / floor)
    base[lexicon.other] = 0
    end = float(np.log10((n_docs + 0.5) / floor))
    sent = spark.sparkContext.broadcast((lexicon, base, _speller(training, n_words)))

    def start():
        lexicon, base, speller = sent.value

        def counted(words: Words) -> list[pa.Array]:
            symbols = lexicon.symbols(words.hashes)
            other = np.flatnonzero(symbols == lexicon.other)
            doc = np.searchsorted(words.first, other, side="right") - 1
            order = np.lexsort([words.hashes[other], doc])
            other, doc = other[order], doc[order]
            hashes = words.hashes[other]
            new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])])) if len(other) else other
            times = np.diff(np.append(new, len(other)))
            structs = pa.StructArray.from_arrays([pa.array(hashes[new].astype(np.int64)), pa.array(times, pa.int64())], names=["hash", "times"])
            bounds = np.searchsorted(doc[new], np.arange(len(words.first)))
            n = np.diff(words.first)
            return [
                pa.array(n + 1, pa.int64()),
                pa.array(n - doc_sums(symbols == lexicon.other, words.first) + (n_docs > 0), pa.int64()),
                pa.array(doc_sums(base[symbols], words.first) + end),
                pa.array(doc_sums(words.ends - words.starts + 1, words.first), pa.int64()),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs),
            ]

        def scored(texts: list[bytes | None]) -> list[pa.Array]:
            found, spelled = [], []
            for low, high in chunks(pa.array(texts, pa.binary())):
                words = Words(texts[low:high], SPACED)
                found.append(counted(words))
                spelled.append(Spelled(words))
            return [*[pa.concat_arrays(c) for c in zip(*found, strict=True)], pa.array(speller.log10(spelled))]

        return scored

    results = "n_tokens long, n_known long, base_score double, _bytes long, _others array<struct<hash:long,times:long>>, score double"
    docs = docs.drop("train_tokens", "bits_per_byte").withColumn("_row", F.monotonically_increasing_id())
    rows = with_text_results(docs, text_col, results, start, SIDE_BY_SIDE).drop(text_col).checkpoint()
    others = rows.select("_row", F.explode("_others").alias("o")).select("_row", "o.*")
    others = others.join(rest.select("hash", "n"), "hash", "left")
    word = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / floor)
    sums = others.groupBy("_row").agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("_n"), F.sum(F.col("times") * word).alias("_b"))
    out = rows.drop("_others").join(sums, "_row", "left")
    out = out.withColumns(
        {
            "n_known": F.col("n_known") + F.coalesce("_n", F.lit(0)),
            "train_tokens": F.lit(total).cast("long"),
            "base_score": F.col("base_score") + F.coalesce("_b", F.lit(0.0)),
        }
    )
    out = out.withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.greatest("_bytes", F.lit(1)))
    return out.drop("_row", "_n", "_b", "_bytes")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by id, is never learnt from."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == 1
    scored = score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
