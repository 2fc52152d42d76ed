"""Running a function over a text column in Arrow batches, and finding words in UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts handed over at once hold about this many bytes; one longer text comes alone.
CHUNK_BYTES = 4_000_000


def with_text_results(
    df: DataFrame, text_col: str, results: str, start: Callable[[], Callable[[list[bytes | None]], list[pa.Array]]], limit: int = CHUNK_BYTES
) -> DataFrame:
    """Add the columns ``results`` (a DDL list) that a function makes from each text.

    ``start`` runs once in each task and returns the function, which gets a list of UTF-8 texts
    (None for null) and returns one Arrow array for each result column. Input columns named like
    a result are replaced by it; all others are kept as they are.
    """
    fields = T.StructType.fromDDL(results).fields
    kept = df.drop(*[f.name for f in fields if f.name != text_col])

    names = [*kept.columns, *[f.name for f in fields]]

    def start_rows():
        results_of = start()
        return lambda part, texts: pa.RecordBatch.from_arrays([*part.columns, *results_of(texts)], names=names)

    return map_text_chunks(kept, text_col, T.StructType([*kept.schema.fields, *fields]), start_rows, limit)


def map_text_chunks(
    df: DataFrame,
    text_col: str,
    schema: T.StructType | str,
    start: Callable[[], Callable[[pa.RecordBatch, list[bytes | None]], pa.RecordBatch]],
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Make any rows from runs of rows; the function gets the rows and their texts."""
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made_of = start()
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            for low, high in chunks(texts, limit):
                yield made_of(batch.slice(low, high - low), texts.slice(low, high - low).to_pylist())

    return df.mapInArrow(run, schema)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows of about ``limit`` bytes."""
    lengths = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)], strict=True)


def _table(is_separator: Callable[[int], bool]) -> bytes:
    """For ``bytes.translate``: A-Z in lower case, and every separator as a space."""
    return bytes(0x20 if is_separator(b) else b + 32 if 65 <= b <= 90 else b for b in range(256))


#: Words end at white space: space, and tab to carriage return.
SPACED = _table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Words are runs of digits, letters and all characters beyond ASCII.
ALPHANUMERIC = _table(lambda b: b < 128 and not chr(b).isalnum())

_PIECE = 1 << 18
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _up_and_down(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse."""
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_MIX)
    return h ^ (h >> np.uint64(29))


class Words:
    """The words of several texts.

    ``text`` holds the normalised texts one after another, word ``i`` being
    ``text[starts[i]:ends[i]]`` with the 64-bit hash ``hashes[i]``; the words of text ``d`` are
    those from ``first[d]`` to ``first[d + 1]``. Byte positions count from the start of all
    texts; text ``d`` begins at ``begins[d]``.
    """

    def __init__(self, texts: list[bytes | None], table: bytes):
        self.text = b" ".join([t or b"" for t in texts] + [b""]).translate(table)
        self.begins = np.concatenate([[0], np.cumsum([len(t or b"") + 1 for t in texts], dtype=np.int64)])
        parts = list(self._pieces())
        self.starts, self.ends, self.hashes = (
            np.concatenate([p[i] for p in parts] or [np.zeros(0, np.uint64 if i == 2 else np.int64)]) for i in range(3)
        )
        self.first = np.searchsorted(self.starts, self.begins)

    def _pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Hash piece by piece, each ending after a space, so that long texts need little memory."""
        at, end = 0, len(self.text)
        up, down = _up_and_down(min(_PIECE, end))
        while at < end:
            stop = min(at + _PIECE, end)
            if stop < end:
                stop = (self.text.rfind(b" ", at, stop) + 1) or (self.text.find(b" ", stop) + 1) or end
            b = np.frombuffer(self.text, np.uint8, stop - at, at)
            inside = np.zeros(len(b) + 2, np.int8)
            inside[1:-1] = b != 0x20
            edges = np.diff(inside)
            s, e = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            if len(b) > len(up):
                up, down = _up_and_down(len(b))
            sums = np.zeros(len(b) + 1, np.uint64)
            np.cumsum((b.astype(np.uint64) + np.uint64(1)) * up[: len(b)], out=sums[1:])
            yield s + at, e + at, mixed((sums[e] - sums[s]) * down[s])
            at = stop

    def word(self, i: int) -> bytes:
        return self.text[self.starts[i] : self.ends[i]]


def doc_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each text's words."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


class HashIndex:
    """Finds the position of 64-bit values in an array of distinct ones, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.probes = keys, 0
        bits = max(4, (len(keys) * 3).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.at = np.full(1 << bits, -1, np.int32)
        left = np.arange(len(keys), dtype=np.int32)
        slots = self._slots(keys)
        while len(left):
            free = self.at[slots] < 0
            self.at[slots[free]] = left[free]  # of several keys for one free slot, one stays
            lost = self.at[slots] != left
            left, slots = left[lost], (slots[lost] + 1) & self.mask
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(_BASE)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        slots = self._slots(keys)
        out = self.at[slots]
        open_ = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) & self.mask
            there = self.at[slots]
            out[open_] = there
            more = (there >= 0) & (self.keys[there] != keys[open_])
            open_, slots = open_[more], slots[more]
        return out


def most_frequent(counts: DataFrame, n_col: str, at_most: int) -> DataFrame:
    """The rows with the largest counts, cut where no more than ``at_most`` remain.

    The cut lies between two classes of counts, each a 16th of a doubling wide.
    """
    size = F.floor(F.log2(F.col(n_col)) * 16)
    classes = counts.groupBy(size.alias("size")).count().collect()
    total, least = 0, None
    for row in sorted(classes, key=lambda r: -r["size"]):
        total += row["count"]
        if total > at_most:
            break
        least = row["size"]
    return counts.where(F.lit(False) if least is None else size >= least)


_BLOCK = 1 << 16
#: Arrays that are summed in one task; more are summed in several rounds.
MERGED = 64


def summed_blocks(
    df: DataFrame, size: int, start: Callable[[], Callable[[pa.RecordBatch, np.ndarray], None]], tasks: int | None = None, of: type = np.int64
) -> DataFrame:
    """Let each task add its rows to an array of ``size`` counts, and sum these arrays.

    Returns ``block`` and its ``counts``, 64-bit integers as bytes, for each run of 65,536 cells that
    aren't all zero. Only such cells are sent. With ``tasks`` there are at most so many arrays, and
    their numbers have the type ``of``.
    """

    def rows(block: list[int], part: int, cells: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
        columns = [pa.array(block, pa.int32()), pa.array([part] * len(block), pa.int32()), pa.array(cells, pa.binary()), pa.array(counts, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["block", "part", "cells", "counts"])

    def packed(block: int, part: int, counts: np.ndarray) -> pa.RecordBatch:
        cells = np.flatnonzero(counts)
        counts = counts[cells]
        small = counts.max() < 256  # told from others by the number of bytes
        return rows([block], part, [cells.astype(np.uint16).tobytes()], [counts.astype(np.uint8 if small else np.int64).tobytes()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, add = np.zeros(size, of), start()
        for batch in batches:
            add(batch, total)
        part = TaskContext.get().partitionId()
        for block, low in enumerate(range(0, size, _BLOCK)):
            own = total[low : low + _BLOCK]
            if own.any():
                yield packed(block, part, own)

    def summed(table: pa.Table) -> np.ndarray:
        total = np.zeros(_BLOCK, np.int64)
        for cells, counts in zip(table.column("cells").to_pylist(), table.column("counts").to_pylist(), strict=True):
            cells = np.frombuffer(cells, np.uint16)
            total[cells] += np.frombuffer(counts, np.uint8 if len(counts) == len(cells) else np.int64)
        return total

    def merge(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([packed(table.column("block")[0].as_py(), table.column("part")[0].as_py() // MERGED, summed(table))])

    def finish(table: pa.Table) -> pa.Table:
        return pa.table({"block": table.column("block").slice(0, 1), "counts": pa.array([summed(table).tobytes()], pa.binary())})

    schema = "block int, part int, cells binary, counts binary"
    sent = (df if tasks is None else df.coalesce(tasks)).mapInArrow(run, schema)
    while tasks is not None and tasks > MERGED:
        sent, tasks = sent.groupBy("block", F.floor(F.col("part") / MERGED)).applyInArrow(merge, schema), -(-tasks // MERGED)
    return sent.groupBy("block").applyInArrow(finish, "block int, counts binary")


def sum_arrays(df: DataFrame, size: int, start: Callable[[], Callable[[pa.RecordBatch, np.ndarray], None]]) -> np.ndarray:
    """The sum of :func:`summed_blocks` on the driver, which gets ``size`` numbers at most."""
    out = np.zeros(size, np.int64)
    for row in summed_blocks(df, size, start).collect():
        low = row["block"] * _BLOCK
        out[low : low + _BLOCK] = np.frombuffer(row["counts"], np.int64)[: size - low]
    return out
