"""Grouping the spelling variants of a corpus's words.

Letters are put into groups, and a word is a vector of how often each group occurs in it. The words
form a trie by these counts, one group for each level. One inserted letter adds one to one count; a
replaced one may also take one from another. So the trie is searched depth first, for all words at
once, with a budget of one surplus and one missing letter, and the words found are compared letter
by letter. Subtrees below the first levels are searched apart from each other, large ones in parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchflow.llm.texts import chunks
from pitchflow.session import shared_dir

#: Words shorter than this, in code points, and rarer ones aren't grouped.
SHORTEST, RAREST = 6, 5
#: A variant's form is at least so many times as frequent.
TIMES = 5
#: Letters with a group of their own, the most frequent first; all others share the last four.
LETTERS = "etaoinsh"
GROUPS = len(LETTERS) + 4
#: Levels of the trie whose counts tell which task searches a subtree.
TOP = 4
#: Words of one subtree that are searched, and that search it, in one task.
PART = 50_000
#: Different words that a task counts before it hands them on.
COUNTED = 500_000
#: Code points that are compared at once.
COMPARED = 1 << 22

_RUNS = re.compile(f"[a-zÀ-ÿ]{{{SHORTEST},}}")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs in ``text``, for words of at least ``SHORTEST`` letters.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. Null texts have none.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            for low, high in chunks(texts):
                for text in texts.slice(low, high - low).to_pylist():
                    counts.update(_RUNS.findall((text or b"").lower().decode()))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """The code points of words one after another, and the words' group counts."""

    def __init__(self, words: list[str]):
        self.text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.length = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.length) - self.length
        group = np.array([LETTERS.find(chr(c)) if chr(c) in LETTERS else len(LETTERS) + c % 4 for c in range(256)])
        cells = np.repeat(np.arange(len(words)) * GROUPS, self.length) + group[self.text & 255]
        self.counts = np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS)

    def one_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each word of ``a`` becomes that of ``b`` by one letter put in or replaced."""
        near = np.zeros(len(a), bool)
        longer = self.length[b] - self.length[a]
        order = np.argsort(self.length[a], kind="stable")
        order = order[(longer[order] == 0) | (longer[order] == 1)]
        for n in np.unique(self.length[a[order]]).tolist():
            own = order[np.searchsorted(self.length[a[order]], n) : np.searchsorted(self.length[a[order]], n, "right")]
            step = max(1, COMPARED // n)
            for i in range(0, len(own), step):
                pairs = own[i : i + step]
                at, of = self.start[a[pairs], None] + np.arange(n), self.start[b[pairs], None] + np.arange(n)
                short, more = self.text[at], longer[pairs] == 1
                same = short == self.text[of]
                near[pairs[~more]] = np.count_nonzero(same[~more], axis=1) == n - 1
                head = np.logical_and.accumulate(same[more], axis=1).sum(axis=1)
                same = (short[more] == self.text[of[more] + 1])[:, ::-1]
                near[pairs[more]] = head + np.logical_and.accumulate(same, axis=1).sum(axis=1) >= n
        return near


class CountTrie:
    """Finds words that are one letter apart, among words in the order of their counts.

    Only the earlier word of a pair finds the later one, which has the same counts or one letter
    more in the first group that differs. So each pair is found once.
    """

    def __init__(self, letters: Letters, members: np.ndarray):
        """``members`` are the positions, in rising order, of the words that are in the trie."""
        self.letters, self.members, self.level_counts = letters, members, letters.counts[members].T.copy()
        self.found, self.waiting, self.n_waiting = [], [], 0

    def near(self, words: np.ndarray) -> np.ndarray:
        """Pairs of a searching word and a member, as two columns."""
        none = np.zeros(len(words), bool)
        self._search(0, 0, len(self.members), words, none, none)
        self._compare()
        return np.concatenate(self.found) if self.found else np.zeros((0, 2), np.int64)

    def _search(self, level: int, low: int, high: int, words: np.ndarray, surplus: np.ndarray, missing: np.ndarray) -> None:
        if level == GROUPS or (high - low) * len(words) <= 512:
            step = max(1, COMPARED // (high - low))
            for i in range(0, len(words), step):
                self.waiting.append((np.repeat(words[i : i + step], high - low), np.tile(self.members[low:high], len(words[i : i + step]))))
                self.n_waiting += len(self.waiting[-1][0])
                if self.n_waiting >= COMPARED // 8:
                    self._compare()
            return
        counts = self.level_counts[level, low:high]
        cuts = [low, *(np.flatnonzero(np.diff(counts)) + low + 1).tolist(), high]
        own = self.letters.counts[words, level]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            more = self.level_counts[level, start] - own
            left = np.flatnonzero((more == 0) | ((more == 1) & ~surplus) | ((more == -1) & surplus & ~missing))
            if len(left):
                self._search(level + 1, start, end, words[left], surplus[left] | (more[left] == 1), missing[left] | (more[left] == -1))

    def _compare(self) -> None:
        if self.waiting:
            a, b = (np.concatenate(side) for side in zip(*self.waiting, strict=True))
            later = b > a
            a, b = a[later], b[later]
            near = self.letters.one_apart(a, b)
            self.found.append(np.stack([a[near], b[near]], axis=1))
            self.waiting, self.n_waiting = [], 0


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, the subtree that holds it (``inside``), and those that it must search."""
    units = np.eye(TOP, dtype=np.int32)
    moves = [0 * units[0], *units, *(units[i] - units[j] for i, j in combinations(range(TOP), 2))]
    for batch in batches:
        own = Letters(batch.column("word").to_pylist()).counts[:, :TOP].astype(np.int32)
        for inside, move in [(True, moves[0]), *((False, m) for m in moves)]:
            to = own + move
            rows = np.flatnonzero((to >= 0).all(axis=1))
            part = batch.take(pa.array(rows))
            columns = [pa.array([r.tobytes() for r in to[rows]], pa.binary()), pa.array([inside] * len(rows), pa.bool_()), *part.columns]
            yield pa.RecordBatch.from_arrays(columns, names=["subtree", "inside", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words that are one inserted, deleted or replaced letter apart.

    ``words`` has distinct ones in ``word`` and their count ``n``. Returns ``word``, ``n``, ``near``
    and ``near_n``, with each pair in both directions.
    """
    rows = words.select("word", "n").mapInArrow(_subtrees, "subtree binary, inside boolean, word string, n long")
    sizes = rows.groupBy("subtree").agg(F.count_if("inside").alias("members"), F.count_if(~F.col("inside")).alias("searching")).where("members > 0")

    def parts(n: str) -> Column:
        return F.ceil(F.col(n) / PART).cast("int")

    rows = rows.join(sizes.select("subtree", parts("members").alias("m"), parts("searching").alias("s")), "subtree")
    own, across = F.when(F.col("inside"), F.col("m")).otherwise(F.col("s")), F.when(F.col("inside"), F.col("s")).otherwise(F.col("m"))
    rows = rows.withColumns({"own": F.pmod(F.hash("word"), own), "across": F.explode(F.sequence(F.lit(0), across - 1))})
    rows = rows.withColumns({"m": F.when(F.col("inside"), F.col("own")).otherwise(F.col("across")), "s": F.when(F.col("inside"), F.col("across")).otherwise(F.col("own"))})

    def search(table: pa.Table) -> pa.Table:
        words, inside = table.column("word").to_pylist(), table.column("inside").to_pylist()
        n = dict(zip(words, table.column("n").to_pylist(), strict=True))
        distinct = sorted(n)
        letters = Letters(distinct)
        order = np.lexsort(letters.counts.T[::-1])
        distinct = [distinct[i] for i in order]
        letters = Letters(distinct)
        members = {w for w, i in zip(words, inside, strict=True) if i}
        searching = {w for w, i in zip(words, inside, strict=True) if not i}
        pairs = CountTrie(letters, np.flatnonzero([w in members for w in distinct])).near(np.flatnonzero([w in searching for w in distinct]))
        both = np.concatenate([pairs, pairs[:, ::-1]])
        names, counts = pa.array(distinct, pa.string()), pa.array([n[w] for w in distinct], pa.int64())
        a, b = pa.array(both[:, 0]), pa.array(both[:, 1])
        return pa.table({"word": names.take(a), "n": counts.take(a), "near": names.take(b), "near_n": counts.take(b)})

    return rows.select("subtree", "m", "s", "inside", "word", "n").groupBy("subtree", "m", "s").applyInArrow(search, "word string, n long, near string, near_n long")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The more frequent spelling that each word of the texts is likely a variant of.

    Two words are near if they differ by one inserted, deleted or replaced letter. The ``form`` of a
    word is its most frequent near word, the first in code-point order among equals, if that is at
    least ``TIMES`` as frequent; ``root`` is where following the forms ends, or the word itself.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word that occurs
    ``RAREST`` times or more; form and form_n are null if there is none. Repeated rows count again.
    """
    shared_dir(docs.sparkSession)
    words = count_words(docs).where(F.col("n") >= RAREST).checkpoint()
    fits = F.when(F.col("near_n") >= TIMES * F.col("n"), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(fits).alias("best"))
    found = best.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")).checkpoint()
    # Forms get more frequent, so following them ends; each round follows twice as many.
    ends = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ends = ends.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if ends.where("moved").isEmpty():
            break
        ends = ends.drop("moved")
    out = words.join(found, "word", "left").join(ends.drop("moved"), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
