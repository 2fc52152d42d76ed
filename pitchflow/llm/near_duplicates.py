"""Near-duplicate documents by the Jaccard similarity of their word n-grams, without misses.

Two texts of the required similarity always share one of the rarest quarter of their n-grams, so
texts are compared only within groups that share such an n-gram. An n-gram's hash puts it into
one of a few classes; the counts of these classes are a point for each text, and the summed
minima of two points are an upper bound for the n-grams that two texts share. A tree of bounding
corners over the points finds, in each group, the texts that can be similar enough. These pairs
are then compared by their whole n-gram sets. A group of very many texts is dealt out in blocks of
texts of like size, and only pairs of blocks that can hold similar texts are searched.

Large groups of near copies would give a pair for any two of them. So each text is first compared
with one other only, then with the closest ones, and only texts that aren't connected by then are
all compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchflow.llm.components import roots
from pitchflow.llm.texts import SPACED, HashIndex, Words, map_text_chunks, mixed, most_frequent
from pitchflow.session import read_table, shared_dir

#: Words in an n-gram; a shorter text is one n-gram as a whole.
WORDS = 5
#: Texts are linked from this Jaccard similarity on, in hundredths.
SIMILARITY = 75
#: Classes of n-grams whose counts make a text's point in the tree, as a power of 2. Before a pair
#: is compared, the classes are split until most hold no n-gram or one.
CLASS_BITS = 6
#: At most so many n-grams are known as frequent. This changes only the order in which n-grams are
#: tried, never what is found.
FREQUENT = 500_000
#: Points in a leaf, and nodes below a node, of the tree; smaller groups are compared directly.
FANOUT = 32
#: Texts of a group that one search holds; larger groups are cut into blocks of about this size.
BLOCK = 2048

_STEP = np.uint64(0x100000001B3)


def ngram_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    words = Words(texts, SPACED)
    runs = {}
    for n in range(1, WORDS + 1):
        if len(words.hashes) >= n:
            h = words.hashes[: len(words.hashes) - n + 1] if n == 1 else runs[n - 1][:-1] * _STEP + words.hashes[n - 1 :]
            runs[n] = h
    out = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        n = min(WORDS, high - low)
        ngrams = np.sort(mixed(runs[n][low : high - n + 1] + np.uint64(n))) if n else np.zeros(0, np.uint64)
        new = np.ones(len(ngrams), bool)
        np.not_equal(ngrams[1:], ngrams[:-1], out=new[1:])
        out.append(ngrams[new])
    return out


def _node(ngrams: np.ndarray) -> int:
    """One number for an n-gram set; equal sets have the same."""
    return int(mixed(ngrams.sum(dtype=np.uint64, keepdims=True) * _STEP + np.uint64(len(ngrams)))[0].astype(np.int64))


def frequent_ngrams(docs: DataFrame, text_col: str) -> np.ndarray:
    """N-grams that several texts of a chunk have, the most frequent first."""

    def start():
        def repeated(_, texts):
            sets = ngram_sets(texts)
            ngrams, counts = np.unique(np.concatenate(sets), return_counts=True)
            more = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(ngrams[more].astype(np.int64)), pa.array(counts[more].astype(np.int64))], names=["ngram", "n"])

        return repeated

    counts = map_text_chunks(docs.select(text_col), text_col, "ngram long, n long", start).groupBy("ngram").agg(F.sum("n").alias("n"))
    top = most_frequent(counts.checkpoint(), "n", FREQUENT).select("ngram", "n").toArrow()
    order = np.lexsort([top.column("ngram").to_numpy(), -top.column("n").to_numpy()])
    return top.column("ngram").to_numpy()[order].astype(np.uint64)


def _rare_first(ngrams: np.ndarray, frequent: HashIndex) -> np.ndarray:
    """Sort by hash, with frequent n-grams after all others and the most frequent last."""
    place = frequent.find(ngrams)
    rest = place >= 0
    return np.concatenate([ngrams[~rest], ngrams[rest][np.argsort(-place[rest])]])


def _described(docs: DataFrame, text_col: str, frequent: Broadcast) -> DataFrame:
    """Add ``node``, ``n_shingles``, ``rare`` (n-grams that a similar text must share) and ``point``.

    Only the first text of equal n-gram sets in a chunk has ``rare``.
    """
    from pyspark.sql import types as T

    own = T.StructType.fromDDL("node long, n_shingles long, rare array<long>, point binary").fields
    names = [*[c for c in docs.columns if c != text_col], *[f.name for f in own]]
    schema = T.StructType([*[f for f in docs.schema.fields if f.name != text_col], *own])

    def start():
        def described(part, texts):
            sets = ngram_sets(texts)
            nodes, rare, points, seen = [], [], [], set()
            for s in sets:
                nodes.append(_node(s) if len(s) else None)
                if len(s) and nodes[-1] not in seen:
                    seen.add(nodes[-1])
                    share = len(s) + (-SIMILARITY * len(s) // 100) + 1
                    rare.append(_rare_first(s, frequent.value)[:share].astype(np.int64))
                    points.append(_packed(s))
                else:
                    rare.append(None)
                    points.append(None)
            kept = [c for name, c in zip(part.schema.names, part.columns, strict=True) if name != text_col]
            made = [pa.array(nodes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(rare, pa.list_(pa.int64())), pa.array(points, pa.binary())]
            return pa.RecordBatch.from_arrays([*kept, *made], names=names)

        return described

    return map_text_chunks(docs, text_col, schema, start)


def _packed(ngrams: np.ndarray) -> bytes:
    """The set's size and its n-grams' classes, of which there are 16 to 32 for each n-gram.

    The classes are sorted, and each is written as its distance from the one before: a byte 255
    for each whole 255, then the rest.
    """
    steps = np.diff((ngrams >> np.uint64(64 - _class_bits(len(ngrams)))).astype(np.int64), prepend=0)
    ends = np.cumsum(steps // 255 + 1)
    out = np.full(ends[-1], 255, np.uint8)
    out[ends - 1] = steps % 255
    return np.uint32(len(ngrams)).tobytes() + out.tobytes()


def _class_bits(size: int) -> int:
    return max(CLASS_BITS, (16 * size).bit_length())


def _unpacked(point: bytes) -> tuple[int, np.ndarray]:
    """A set's size and its n-grams' classes, sorted and numbered."""
    steps = np.frombuffer(point, np.uint8, offset=4)
    return int(np.frombuffer(point, np.uint32, 1)[0]), _numbered(np.cumsum(steps, dtype=np.int64)[steps != 255])


def _numbered(classes: np.ndarray) -> np.ndarray:
    """Sorted classes in the upper 32 bits; the lower ones tell n-grams of one class apart."""
    return (classes << 32) + np.arange(len(classes)) - np.searchsorted(classes, classes)


def _counts(point: tuple[int, np.ndarray]) -> np.ndarray:
    """How many of a set's n-grams are in each of the tree's classes."""
    size, classes = point
    return np.bincount(classes >> (32 + _class_bits(size) - CLASS_BITS), minlength=1 << CLASS_BITS)


def _shared_at_most(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> int:
    """The summed minima of two sets' counts by their finest common classes."""
    finer = _class_bits(a[0]) - _class_bits(b[0])
    x = _numbered(a[1] >> (32 + finer)) if finer > 0 else a[1]
    y = _numbered(b[1] >> (32 - finer)) if finer < 0 else b[1]
    both = np.concatenate([x, y])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _needed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """N-grams that sets of these sizes must share to be linked."""
    return -((a + b) * -SIMILARITY // (100 + SIMILARITY))


class CountTree:
    """Points packed into a tree; each node knows its points' largest counts, smallest size and range of parts."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray, parts: np.ndarray):
        # Parts with many points lie together, so that whole nodes are of one part.
        _, part, members = np.unique(parts, return_inverse=True, return_counts=True)
        self.order = np.lexsort([*counts[:, :2].T, sizes, np.where(members[part] > FANOUT, part, -1)])
        self.levels = [(sizes[self.order], counts[self.order], parts[self.order], parts[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            size, top, low, high = self.levels[-1]
            cuts = np.arange(0, len(top), FANOUT)
            self.levels.append((np.minimum.reduceat(size, cuts), np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def within_reach(self, size: int, counts: np.ndarray, part: int) -> np.ndarray:
        """The points of other parts that can be similar enough to this one."""
        nodes = np.arange(len(self.levels[-1][0]))
        for k in range(len(self.levels) - 1, -1, -1):
            least, top, low, high = self.levels[k]
            nodes = nodes[(low[nodes] != part) | (high[nodes] != part)]
            nodes = nodes[np.minimum(top[nodes], counts).sum(axis=1) >= _needed(least[nodes], size)]
            if k:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[k - 1][0])]
        return self.order[nodes]


def _group_pairs(sizes: np.ndarray, counts: np.ndarray, parts: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a group's points in reach of each other whose parts differ.

    Points of side 0 are paired only with those of side 1; in a group of side -1 all are paired.
    """
    if len(sizes) <= FANOUT:
        a, b = np.triu_indices(len(sizes), 1)
        near = np.minimum(counts[a], counts[b]).sum(axis=1) >= _needed(sizes[a], sizes[b])
        near &= (parts[a] != parts[b]) & ((sides[a] < 0) | (sides[a] != sides[b]))
    else:
        asking, sought = np.flatnonzero(sides <= 0), np.flatnonzero(sides != 0)
        tree = CountTree(sizes[sought], counts[sought], parts[sought])
        found = [sought[tree.within_reach(*p)] for p in zip(sizes[asking].tolist(), counts[asking], parts[asking].tolist(), strict=True)]
        a, b = np.repeat(asking, [len(f) for f in found]), np.concatenate(found)
        near = (a < b) | (sides[a] == 0)
    return a[near], b[near]


def _closest(a: np.ndarray, b: np.ndarray, likeness: np.ndarray) -> np.ndarray:
    """Which pairs are the most alike that one of their ends has."""
    order = np.argsort(-likeness, kind="stable")
    ends, pair = np.stack([a[order], b[order]], axis=1).ravel(), np.repeat(order, 2)
    return np.unique(pair[np.unique(ends, return_index=True)[1]])


def _search(rows: DataFrame, closest: bool = False) -> DataFrame:
    """Pairs ``a`` and ``b`` to compare in each group of ``ngram``; rows have node, part, side and point.

    With ``closest``, a text has only its most similar one of the groups that are read together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, given = None, set()
        for batch in _and_end(batches):
            table = [x for x in (left, batch) if x is not None]
            if not table:
                return
            rows_ = pa.Table.from_batches(table).combine_chunks()
            groups = rows_.column("ngram").to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]])
            whole = len(cuts) - 1 if batch is None else len(cuts) - 2  # the last group may go on
            node, part, side = (rows_.column(name).to_numpy() for name in ("node", "part", "side"))
            points = [_unpacked(p) for p in rows_.column("point").to_pylist()]
            sizes, counts = np.array([n for n, _ in points]), np.array([_counts(p) for p in points])
            pairs = [np.zeros((2, 0), np.int64)]
            for low, high in zip(cuts[:whole], cuts[1 : whole + 1], strict=True):
                pairs.append(np.stack(_group_pairs(sizes[low:high], counts[low:high], part[low:high], side[low:high])) + low)
            a, b = np.concatenate(pairs, axis=1)
            # The same two texts can meet in many groups.
            text = np.unique(node, return_inverse=True)[1]
            a, b = np.where(text[a] < text[b], a, b), np.where(text[a] < text[b], b, a)
            once = np.unique(text[a] * len(text) + text[b], return_index=True)[1]
            a, b = a[once], b[once]
            shared = np.array([_shared_at_most(points[i], points[j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)], np.int64)
            near = shared >= _needed(sizes[a], sizes[b])
            a, b, shared = a[near], b[near], shared[near]
            if closest and len(a):
                chosen = _closest(text[a], text[b], shared / (sizes[a] + sizes[b]))
                a, b = a[chosen], b[chosen]
            new = set(zip(node[a].tolist(), node[b].tolist(), strict=True))
            new -= given
            given = new if len(given) > 1_000_000 else given | new
            if new:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*new, strict=True)], names=["a", "b"])
            left = rows_.slice(int(cuts[whole])).to_batches()[0] if whole < len(cuts) - 1 else None

    return rows.mapInArrow(run, "a long, b long").distinct()


def _and_end(batches):
    yield from batches
    yield None


def _compared(docs: DataFrame, text_col: str, pairs: DataFrame) -> DataFrame:
    """The pairs whose whole n-gram sets are similar enough."""
    spark = docs.sparkSession
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    # A bit for each value of a node's upper 24 bits: at most 262,144 numbers, however many nodes.
    slot = F.shiftrightunsigned("node", 40)
    bits = ends.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(shiftrightunsigned(node, 40) & 63))")).alias("bits")).toArrow()
    wanted = np.zeros(1 << 18, np.uint64)
    wanted[bits.column("word").to_numpy()] = bits.column("bits").to_numpy().astype(np.uint64)
    sent = spark.sparkContext.broadcast(wanted)

    def start():
        seen: set[int] = set()

        def sets(_, texts):
            nodes, found = [], []
            for s in ngram_sets(texts):
                if len(s):
                    node = _node(s)
                    at = (node & ((1 << 64) - 1)) >> 40
                    if int(sent.value[at >> 6]) >> (at & 63) & 1 and node not in seen:
                        seen.add(node)
                        nodes.append(node)
                        found.append(s.tobytes())
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.binary())], names=["node", "ngrams"])

        return sets

    sets = map_text_chunks(docs.select(text_col), text_col, "node long, ngrams binary", start).dropDuplicates(["node"])
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("ngrams").alias("of_a")), "a").join(sets.select(F.col("node").alias("b"), F.col("ngrams").alias("of_b")), "b")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                keep.append(int((a[at] == b).sum()) >= _needed(len(a), len(b)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "of_a", "of_b").mapInArrow(similar, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others.

    Words end at white space and A-Z count as lower case. Two documents are linked when the
    Jaccard similarity of their sets of distinct five-word n-grams is 0.75 or more; a text of
    fewer words is one n-gram. Returns for each row ``id_col``, ``n_shingles`` (the size of its
    set) and ``component_id``, the smallest id in its group. A null, empty or blank text has no
    n-grams and is alone. Rows with a null id take part, and have their group's smallest id, or
    null. Rows that repeat an id stay separate rows, each grouped by its own text.
    """
    rows = _with_roots(docs.select(id_col, text_col), text_col)
    lowest = rows.where("root is not null").groupBy("root").agg(F.min(id_col).alias("component_id"))
    return rows.join(lowest, "root", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))


def _with_roots(docs: DataFrame, text_col: str) -> DataFrame:
    """Each row without its text, but with ``n_shingles`` and ``root``, a number for its group."""
    shared_dir(docs.sparkSession)
    frequent = docs.sparkSession.sparkContext.broadcast(HashIndex(frequent_ngrams(docs, text_col)))
    rows = _described(docs, text_col, frequent).checkpoint()
    in_group = Window.partitionBy("ngram")
    shared = (
        rows.where("rare is not null")
        .select("node", F.explode("rare").alias("ngram"))
        .withColumns({"low": F.min("node").over(in_group), "high": F.max("node").over(in_group)})
        .where("low < high")
        .dropDuplicates(["ngram", "node"])
        .checkpoint()
    )
    points = rows.where("point is not null").groupBy("node").agg(F.first("point").alias("point"), F.first("n_shingles").alias("size")).checkpoint()
    # First each text is compared with the one that it shares most of these n-grams with, of the
    # first ones of its groups.
    first = shared.where("node != low").groupBy("node", "low").count().groupBy("node").agg(F.max_by("low", F.struct("count", "low")).alias("low")).checkpoint()
    ends = F.array(F.struct(F.col("node"), F.lit(0).alias("part")), F.struct(F.col("low").alias("node"), F.lit(1).alias("part")))
    ends = first.select(F.xxhash64("node", "low").alias("ngram"), F.explode(ends).alias("end")).select("ngram", "end.*").join(points, "node").withColumn("side", F.lit(-1))
    links = _compared(docs, text_col, _search(_grouped(ends)).checkpoint()).checkpoint()
    linked = roots(links)

    # Then with the closest text of its groups that it isn't connected with yet, and at last those
    # that had one with all of these. Of n-grams that the same texts share, one is enough.
    part = F.coalesce("root", "node")
    compared = first.select(F.least("node", "low").alias("a"), F.greatest("node", "low").alias("b"))
    shared = shared.select("ngram", "node")
    for closest in (True, False):
        labelled = shared.join(linked, "node", "left").select("ngram", "node", part.alias("part"))
        members = labelled.groupBy("ngram").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("of"))
        several = members.where("low < high").groupBy("n", "of").agg(F.min("ngram").alias("ngram")).select("ngram", "n").checkpoint()
        members = labelled.join(several.where(F.col("n") <= BLOCK), "ngram").join(points, "node").withColumn("side", F.lit(-1))
        large = several.where(F.col("n") > BLOCK)
        if not large.isEmpty():
            members = members.select(*_MEMBER).unionByName(_in_blocks(labelled.join(F.broadcast(large), "ngram").join(points, "node")))
        found = _search(_grouped(members), closest).checkpoint()
        rest = found.join(compared, ["a", "b"], "left_anti").checkpoint()
        links, compared = links.unionByName(_compared(docs, text_col, rest)).checkpoint(), compared.unionByName(rest)
        linked = roots(links)
        shared = shared.join(found.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")

    return rows.drop("rare", "point").join(linked, "node", "left").withColumn("root", part).drop("node")


_MEMBER = ("ngram", "node", "part", "side", "point")


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.select(*_MEMBER).withColumn("part", F.col("part").cast("long")).repartition("ngram").sortWithinPartitions("ngram")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal groups out as pairs of blocks that can hold similar texts; each pair is a group of its own.

    A block has texts of like size. Parts with many texts in a group have their own blocks, as
    these needn't be searched against each other.
    """
    members = members.select("ngram", "node", "part", "size", "point").checkpoint()
    # Similar texts are at most one of these classes apart.
    members = members.withColumn("kind", F.floor(F.log(F.col("size")) / float(np.log(100 / SIMILARITY)) + 1e-9))
    own = members.groupBy("ngram", "part").count().where(F.col("count") > BLOCK // 4).select("ngram", "part", F.col("part").alias("own"))
    members = members.join(F.broadcast(own), ["ngram", "part"], "left").withColumn("own", F.coalesce("own", F.lit(-1)))
    blocks = members.groupBy("ngram", "own", "kind").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(F.broadcast(blocks), ["ngram", "own", "kind"])
    members = members.withColumn("block", F.xxhash64("ngram", "own", "kind", F.pmod(F.xxhash64("node"), "blocks"))).drop("own", "blocks", "size").checkpoint()

    corner = "ngram long, block long, kind long, low long, high long, least long, top binary"

    def corners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [_unpacked(p) for p in batch.column("point").to_pylist()]
            if points:
                tops = pa.array([_counts(p).astype(np.int32).tobytes() for p in points], pa.binary())
                part = batch.column("part")
                table = pa.table([*[batch.column(c) for c in ("ngram", "block", "kind")], part, part, pa.array([n for n, _ in points], pa.int64()), tops], names=_CORNER)
                for block in pa.compute.unique(table.column("block")):
                    yield from merged(table.filter(pa.compute.equal(table.column("block"), block))).to_batches()

    def merged(table: pa.Table) -> pa.Table:
        top = np.max([np.frombuffer(t, np.int32) for t in table.column("top").to_pylist()], axis=0)
        first = {name: table.column(name)[0].as_py() for name in ("ngram", "block", "kind")}
        ends = {"low": pa.compute.min(table.column("low")), "high": pa.compute.max(table.column("high")), "least": pa.compute.min(table.column("least"))}
        return pa.Table.from_pylist([first | {k: v.as_py() for k, v in ends.items()} | {"top": top.tobytes()}], schema=table.schema)

    def in_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [batch.column(c).to_numpy() for c in ("least", "least_b")]
            shared = [np.minimum(np.frombuffer(x, np.int32), np.frombuffer(y, np.int32)).sum() for x, y in zip(batch.column("top").to_pylist(), batch.column("top_b").to_pylist(), strict=True)]
            yield batch.select(["block", "block_b"]).filter(pa.array(np.array(shared, np.int64) >= _needed(*least), pa.bool_()))

    a = members.select("ngram", "block", "kind", "part", "point").mapInArrow(corners, corner).groupBy("block").applyInArrow(merged, corner).checkpoint()
    b = a.select("ngram", *[F.col(c).alias(f"{c}_b") for c in _CORNER[1:]])
    one_part = (F.col("low") == F.col("high")) & (F.col("low_b") == F.col("high_b")) & (F.col("low") == F.col("low_b"))
    pairs = a.join(b, "ngram").where((F.col("block") <= F.col("block_b")) & (F.abs(F.col("kind") - F.col("kind_b")) <= 1) & ~one_part)
    pairs = pairs.select("block", "block_b", "least", "least_b", "top", "top_b").mapInArrow(in_reach, "block long, block_b long")
    same = F.col("block") == F.col("block_b")
    ends = F.when(same, F.array(F.struct("block", F.lit(-1).alias("side")))).otherwise(F.array(F.struct("block", F.lit(0).alias("side")), F.struct(F.col("block_b").alias("block"), F.lit(1).alias("side"))))
    ends = pairs.select(F.xxhash64("block", "block_b").alias("pair"), F.explode(ends).alias("end")).select("pair", "end.*")
    return members.drop("ngram").join(ends, "block").withColumnRenamed("pair", "ngram").select(*_MEMBER)


_CORNER = ["ngram", "block", "kind", "low", "high", "least", "top"]


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group; columns stay as they are.

    A document without an id stays only if no other of its group has one. Documents without words
    are no one's duplicates and stay. Of rows that repeat both id and text one stays.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64(text_col))
    rows = _with_roots(keyed.select(id_col, "_text_key", text_col), text_col)
    order = F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), F.col("_text_key").alias("key"))
    first = rows.where("root is not null").groupBy("root").agg(F.min(order).alias("first")).select(F.col("first.id").alias("_kept_id"), F.col("first.key").alias("_kept_key"))
    kept = first.unionAll(rows.where("root is null").select(id_col, "_text_key"))
    same = F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_text_key") == F.col("_kept_key"))
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_col, "_text_key"]).drop("_text_key")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))
