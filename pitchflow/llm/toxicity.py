"""Toxicity scores of whole texts by a small recurrent network.

A gated recurrent network reads windows of words in both directions. A word's input is a vector
for the word and one for its characters, both looked up by hash. Attention pools the states of a
window, and a text is as toxic as its most toxic window; windows overlap and cover the whole text. The network is trained in numpy from a bounded sample of labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.llm.texts import SPACED, Words, mixed, with_text_results
from pitchflow.session import read_table

#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 24
#: Labelled texts of each class that the network learns from, at most.
SAMPLE = 1500
#: Size of a state in each direction, and of the word and character vectors.
STATES, WIDTH = 8, 8
WORD_SLOTS, CHAR_SLOTS = 1 << 15, 1 << 13


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * (np.tanh(np.float32(0.5) * x) + np.float32(1))


class Windows:
    """Overlapping windows over the words of several texts."""

    def __init__(self, texts: list[bytes | None]):
        words = Words(texts, SPACED)
        n = np.diff(words.first)
        self.per_text = np.where(n > 0, np.maximum(1, -(-(n - WINDOW + STRIDE) // STRIDE)), 0)
        self.text = np.repeat(np.arange(len(texts)), self.per_text)
        self.first = np.concatenate([[0], np.cumsum(self.per_text)])
        start = words.first[self.text] + STRIDE * (np.arange(len(self.text)) - self.first[self.text])
        self.size = np.minimum(WINDOW, words.first[self.text + 1] - start)
        distinct, at, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.word_slots = (distinct >> np.uint64(49)).astype(np.int64)
        sizes = (words.ends - words.starts)[at] + 1
        place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        text = np.frombuffer(b"  " + words.text + b" ", np.uint8).astype(np.uint64)
        byte = np.repeat(words.starts[at], sizes) + place  # a word's byte triples, with the space around it
        triple = text[byte + 1] << np.uint64(16) | text[byte + 2] << np.uint64(8) | text[np.minimum(byte + 3, len(text) - 1)]
        self.char_slots = (mixed(triple + np.uint64(1)) >> np.uint64(51)).astype(np.int64)
        self.char_first = np.cumsum(sizes) - sizes
        self.char_count = sizes
        # One more word number, after all others, stands for the places after a window's end.
        cells = start[:, None] + np.arange(WINDOW)
        self.words = np.where(np.arange(WINDOW) < self.size[:, None], np.append(number, len(distinct))[np.minimum(cells, len(number))], len(distinct))

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Each text's highest score; -inf for a text without words."""
        out = np.full(len(self.per_text), -np.inf)
        full = np.flatnonzero(self.per_text)
        if len(full):
            out[full] = np.maximum.reduceat(scores, self.first[full])
        return out


class Network:
    """Two gated recurrent layers, one for each direction, with attention pooling."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.p = {
            "word": small(WORD_SLOTS, WIDTH) * np.float32(0.1),
            "char": small(CHAR_SLOTS, WIDTH) * np.float32(0.1),
            "inputs": small(2, 2 * WIDTH, 3 * STATES),
            "bias": np.zeros((2, 3 * STATES), np.float32),
            "gates": small(2, STATES, 2 * STATES),
            "new": small(2, STATES, STATES),
            "look": small(2 * STATES),
            "out": small(2 * STATES),
            "level": np.zeros(1, np.float32),
        }
        self.scale = np.array([1.0, 0.0])  # from the best window's score to the text's log odds
        self.empty = -3.0

    def _read(self, x: np.ndarray, inside: np.ndarray, d: int, keep: list | None = None) -> np.ndarray:
        """States after each word; ``x`` is words x windows x inputs."""
        gates, new = self.p["gates"][d], self.p["new"][d]
        h, out = np.zeros((x.shape[1], STATES), np.float32), np.empty((*x.shape[:2], STATES), np.float32)
        for t in range(len(x)) if d == 0 else range(len(x) - 1, -1, -1):
            zr = _sigmoid(x[t, :, : 2 * STATES] + h @ gates)
            z, r = zr[:, :STATES] * inside[t], zr[:, STATES:]
            n = np.tanh(x[t, :, 2 * STATES :] + (r * h) @ new)
            if keep is not None:
                keep.append((t, h, z, zr[:, :STATES], r, n))
            h = h + z * (n - h)
            out[t] = h
        return out

    def _word_inputs(self, word_slots: np.ndarray, char_slots: np.ndarray, char_count: np.ndarray) -> np.ndarray:
        """The input of each word, and zeros after the last one."""
        out = np.zeros((len(word_slots) + 1, 2 * WIDTH), np.float32)
        if len(word_slots):
            out[:-1, :WIDTH] = self.p["word"][word_slots]
            chars = np.add.reduceat(self.p["char"][char_slots], np.cumsum(char_count) - char_count, axis=0)
            out[:-1, WIDTH:] = chars / char_count[:, None].astype(np.float32)
        return out

    def scores(self, w: Windows) -> np.ndarray:
        """The log odds of each window."""
        x = self._word_inputs(w.word_slots, w.char_slots, w.char_count)
        x = [x @ self.p["inputs"][d] + self.p["bias"][d] for d in (0, 1)]
        out = np.zeros(len(w.words), np.float32)
        for at in range(0, len(out), 4096):
            rows, inside = w.words[at : at + 4096].T, (np.arange(WINDOW)[:, None] < w.size[at : at + 4096])[:, :, None].astype(np.float32)
            states = np.concatenate([self._read(x[d][rows], inside, d) for d in (0, 1)], axis=2)
            out[at : at + 4096] = self._pooled(states, inside)[0]
        return out

    def _pooled(self, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        look = np.where(inside[:, :, 0] > 0, states @ self.p["look"], -1e9)
        share = np.exp(look - look.max(axis=0))
        share = (share / share.sum(axis=0)).astype(np.float32)
        pooled = (share[:, :, None] * states).sum(axis=0)
        return pooled @ self.p["out"] + self.p["level"], share, pooled

    def learn(self, w: Windows, rows: np.ndarray, labels: np.ndarray, moments: dict, rate: float = 0.01) -> None:
        """One step of gradient descent (Adam) on some windows."""
        p, g = self.p, {}
        used, words = np.unique(np.append(w.words[rows].T, len(w.word_slots)), return_inverse=True)
        words, used = words[:-1].reshape(WINDOW, -1), used[:-1]
        sizes = w.char_count[used]
        chars = w.char_slots[np.repeat(w.char_first[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        inside = (np.arange(WINDOW)[:, None] < w.size[rows])[:, :, None].astype(np.float32)
        vectors, kept = self._word_inputs(w.word_slots[used], chars, sizes)[words], ([], [])
        states = np.concatenate([self._read(vectors @ p["inputs"][d] + p["bias"][d], inside, d, kept[d]) for d in (0, 1)], axis=2)
        score, share, pooled = self._pooled(states, inside)
        error = ((_sigmoid(score) - labels) / len(rows)).astype(np.float32)
        g["out"], g["level"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * p["out"]
        to_look = share * ((states * to_pooled).sum(axis=2) - (pooled * to_pooled).sum(axis=1))
        g["look"] = np.einsum("tb,tbs->s", to_look, states)
        to_states = share[:, :, None] * to_pooled + to_look[:, :, None] * p["look"]
        for name in ("inputs", "bias", "gates", "new"):
            g[name] = np.zeros_like(p[name])
        to_vectors = np.zeros_like(vectors)
        for d in (0, 1):
            back = np.zeros((len(rows), STATES), np.float32)
            for t, h, z, gate, r, n in reversed(kept[d]):
                back = back + to_states[t, :, d * STATES : (d + 1) * STATES]
                to_n = back * z * (1 - n * n)
                to_rh = to_n @ p["new"][d].T
                to_gates = np.hstack([back * (n - h) * inside[t] * gate * (1 - gate), to_rh * h * r * (1 - r)])
                g["new"][d] += (r * h).T @ to_n
                g["gates"][d] += h.T @ to_gates
                to_x = np.hstack([to_gates, to_n])
                g["inputs"][d] += vectors[t].T @ to_x
                g["bias"][d] += to_x.sum(axis=0)
                to_vectors[t] += to_x @ p["inputs"][d].T
                back = back * (1 - z) + to_rh * r + to_gates @ p["gates"][d].T
        flat, to_flat = words.ravel(), to_vectors.reshape(-1, 2 * WIDTH)
        of_word = np.stack([np.bincount(flat, to_flat[:, k], minlength=len(used) + 1)[:-1] for k in range(2 * WIDTH)], axis=1)
        of_char = np.repeat(of_word[:, WIDTH:] / sizes[:, None], sizes, axis=0)
        g["word"] = np.stack([np.bincount(w.word_slots[used], of_word[:, k], minlength=WORD_SLOTS) for k in range(WIDTH)], axis=1)
        g["char"] = np.stack([np.bincount(chars, of_char[:, k], minlength=CHAR_SLOTS) for k in range(WIDTH)], axis=1)
        moments["steps"] = moments.get("steps", 0) + 1
        for name, grad in g.items():
            m, v = moments.setdefault(name, (np.zeros_like(grad), np.zeros_like(grad)))
            m += np.float32(0.1) * (grad - m)
            v += np.float32(0.01) * (grad * grad - v)
            p[name] -= (rate * (m / (1 - 0.9 ** moments["steps"])) / (np.sqrt(v / (1 - 0.99 ** moments["steps"])) + 1e-7)).astype(np.float32)


def train(texts: list[bytes | None], labels: list[int], prior: float = 0.0, steps: int = 150, seed: int = 0) -> Network:
    """Train on labelled texts: in each round, on every text's most toxic window so far and another.

    A text's label holds for its most toxic window; of a text that isn't toxic, it holds for all.
    Rounds go on until ``steps`` steps are made. ``prior`` is added to the log odds where toxic texts are rarer than among these.
    """
    net, rng, y = Network(seed), np.random.default_rng(seed), np.array(labels, np.int64)
    if not len(y) or y.min() == y.max():
        net.scale, net.empty = np.array([0.0, -5.0 if not y.sum() else 5.0]), -5.0
        return net
    w = Windows(texts)
    in_text = np.zeros((2, WORD_SLOTS))
    slots = np.append(w.word_slots, WORD_SLOTS)[w.words]
    pairs = np.unique(w.text[:, None] * (WORD_SLOTS + 1) + slots)
    text, slot = pairs // (WORD_SLOTS + 1), pairs % (WORD_SLOTS + 1)
    for label in (0, 1):
        in_text[label] = np.bincount(slot[(slot < WORD_SLOTS) & (y[text] == label)], minlength=WORD_SLOTS)
    odds = np.log((in_text[1] + 0.5) / (y.sum() + 1)) - np.log((in_text[0] + 0.5) / ((1 - y).sum() + 1))
    odds *= in_text.sum(axis=0) / (in_text.sum(axis=0) + 5)
    net.p["word"][:, 0] = odds / 2
    scores = np.append(odds, -9)[slots].max(axis=1)
    full, moments = np.flatnonzero(w.per_text), {}
    batch = int(np.clip(len(full) // 12, 32, 256))
    while moments.get("steps", 0) < steps:
        best = np.array([w.first[i] + scores[w.first[i] : w.first[i + 1]].argmax() for i in full])
        clean = full[y[full] == 0]
        other = w.first[clean] + rng.integers(0, w.per_text[clean])
        rows = rng.permutation(np.concatenate([best, other]))
        for at in range(0, len(rows), batch):
            own = rows[at : at + batch]
            net.learn(w, own, y[w.text[own]], moments)
        scores = net.scores(w)
    best = w.best(scores)[full]
    a, b = 1.0, 0.0
    for _ in range(200):  # fit the log odds of a text to its best window
        error = 1 / (1 + np.exp(-np.clip(a * best + b, -30, 30))) - y[full]
        a, b = a - 0.05 * (error * best).mean(), b - 0.3 * error.mean()
    net.scale = np.array([max(a, 0.05), b + prior])
    return net


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5 on.

    ``labels`` has ``id_col`` and ``toxic``; the network learns from at most ``SAMPLE`` labelled
    rows of each class for which ``learn``, a condition on the id, is true. Nothing but the text
    decides a score. A null, empty or blank text gets a fixed low score, as does every text when
    no text is labelled toxic. Input columns named like a result are replaced.
    """
    known = labels.where(learn).where("toxic is not null").groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64(id_col), F.col(id_col)]
    some = known.where("toxic = 1").orderBy(*order).limit(SAMPLE).unionAll(known.where("toxic = 0").orderBy(*order).limit(SAMPLE))
    # At most 2 x SAMPLE ids are broadcast, and each gives one text however often it is repeated.
    texts = docs.select(id_col, text_col).join(F.broadcast(some), id_col).groupBy(id_col, "toxic").agg(F.min(text_col).alias("text"))
    rows = texts.select("text", "toxic", id_col).collect()
    rows.sort(key=lambda r: (r[2], r[0] or ""))
    toxic, clean = known.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count(F.when(F.col("toxic") == 0, 1))).first()
    prior = float(np.log((toxic + 1) / (clean + 1)) - np.log((min(toxic, SAMPLE) + 1) / (min(clean, SAMPLE) + 1)))
    net = docs.sparkSession.sparkContext.broadcast(train([r[0] and r[0].encode() for r in rows], [r[1] for r in rows], prior))

    def start():
        def scored(texts: list[bytes | None]) -> list[pa.Array]:
            windows = Windows(texts)
            best = windows.best(net.value.scores(windows))
            odds = np.where(np.isinf(best), net.value.empty, net.value.scale[0] * np.where(np.isinf(best), 0, best) + net.value.scale[1])
            score = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

        return scored

    return with_text_results(docs, text_col, "score double, predicted int", start)


def _fold(id_col: str = "doc_id") -> Column:
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(5))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents; labels of a fifth of them, chosen by id, are never used."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, tables, "labels"), _fold() != 0)
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score", "predicted")
