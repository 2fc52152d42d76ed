"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into pieces by the tokenizer's pattern. The distinct pieces a task hasn't met yet
are put into zero-padded matrices by length. In each round every row merges its leftmost pair of
lowest rank, found by hashed pair lookup, and closes the gap; rows without a pair left are done.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from pitchflow.llm.texts import HashIndex, with_text_results
from pitchflow.session import read_table

#: How texts are split before merging; a token never crosses a piece.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer pieces find their lowest pair with a heap instead of a scan of the whole row.
LONG_PIECE = 512
#: Pieces whose tokens a task remembers.
REMEMBERED = 600_000

_NONE = np.int64(1 << 40)


class BytePairs:
    """Encodes and decodes with the token ranks of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            pairs = [line.split() for line in f.read().splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = [b""] * (1 + max(self.ranks.values()))
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.vocabulary = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        found = [
            (self.ranks[token[:k]] << 20 | self.ranks[token[k:]], rank)
            for token, rank in self.ranks.items()
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        ]
        pairs, self.merged = (np.array(x, np.int64) for x in zip(*found, strict=True))
        self.pairs = HashIndex(pairs)
        self._pattern = regex.compile(PIECES)
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.uint16 if len(self.lengths) < 65536 else np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or a value above all tokens."""
        at = self.pairs.find((left << 20 | right).ravel()).reshape(left.shape)
        return np.where(at >= 0, self.merged[at], _NONE)

    def _merge_rows(self, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row of tokens as far as it goes; returns the rows and their new sizes."""
        done, active = rows.copy(), np.arange(len(rows))
        sizes, width = sizes.copy(), np.arange(rows.shape[1])
        pairs = np.where(width[1:] < sizes[:, None], self._joined(rows[:, :-1], rows[:, 1:]), _NONE)
        while len(active):
            at = pairs.argmin(axis=1)  # the leftmost of the lowest
            lines = np.arange(len(active))
            lowest = pairs[lines, at]
            go = lowest < _NONE
            if not go.all():
                over = active[~go]
                done[over] = rows[~go]
                active, rows, pairs, at, lowest = active[go], rows[go], pairs[go], at[go], lowest[go]
                lines = np.arange(len(active))
                if not len(active):
                    break
            keep = width != at[:, None] + 1
            rows[lines, at] = lowest
            rows = np.concatenate([rows[keep].reshape(len(rows), -1), np.zeros((len(rows), 1), np.int64)], axis=1)
            keep_pairs = width[:-1] != at[:, None]
            pairs = np.concatenate([pairs[keep_pairs].reshape(len(rows), -1), np.full((len(rows), 1), _NONE)], axis=1)
            sizes[active] -= 1
            now = sizes[active]
            before, after = np.maximum(at - 1, 0), np.minimum(at + 1, rows.shape[1] - 1)
            left, right = self._joined(rows[lines, before], lowest), self._joined(lowest, rows[lines, after])
            pairs[lines[at > 0], before[at > 0]] = left[at > 0]
            inside = at < rows.shape[1] - 1
            pairs[lines[inside], at[inside]] = np.where(at + 1 < now, right, _NONE)[inside]
        return done, sizes

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece; a heap yields its leftmost pair of lowest rank."""
        tokens: list[bytes | None] = [bytes([b]) for b in piece]
        after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else len(piece)
            if j < len(piece) and (rank := self.ranks.get(tokens[i] + tokens[j])) is not None:
                heapq.heappush(heap, (rank, i, len(tokens[i]) + len(tokens[j])))

        for i in range(len(piece)):
            offer(i)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if tokens[i] is None or j == len(piece) or len(tokens[i]) + len(tokens[j]) != size:
                continue  # one of the pair has been merged meanwhile
            tokens[i], tokens[j] = tokens[i] + tokens[j], None
            after[i] = after[j]
            if after[j] < len(piece):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [self.ranks[t] for t in tokens if t is not None]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that aren't remembered yet, all of one length class at a time."""
        raw = [p.encode() for p in pieces]
        sizes = np.array([len(r) for r in raw])
        counts, found = np.zeros(len(raw), np.int64), []
        low = 1
        while low <= LONG_PIECE:
            high = low + max(1, low // 4)
            of_class = np.flatnonzero((sizes >= low) & (sizes < min(high, LONG_PIECE + 1)))
            for part in np.array_split(of_class, 1 + len(of_class) * high // 400_000):
                if len(part):
                    width = max(2, int(sizes[part].max()))
                    padded = np.frombuffer(b"".join([raw[i].ljust(width, b"\0") for i in part]), np.uint8).reshape(-1, width)
                    rows, left = self._merge_rows(self.of_byte[padded], sizes[part])
                    counts[part] = left
                    found.append((part, rows[np.arange(width) < left[:, None]]))
            low = high
        for i in np.flatnonzero(sizes > LONG_PIECE):
            ids = self._merge_long(raw[i])
            counts[i] = len(ids)
            found.append((np.array([i]), np.array(ids, np.int64)))
        order = np.concatenate([part for part, _ in found])
        starts = np.zeros(len(raw), np.int64)
        starts[order] = np.concatenate([[0], np.cumsum(counts[order])[:-1]]) + len(self.ids)
        self.ids = np.concatenate([self.ids, *[ids.astype(self.ids.dtype) for _, ids in found]])
        self.starts, self.counts = np.concatenate([self.starts, starts]), np.concatenate([self.counts, counts])

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids begin and end."""
        if len(self.codes) > REMEMBERED:
            self._forget()
        codes, split, numbers, sizes = self.codes, self._pattern.findall, [], []
        known, new = len(codes), []
        for text in texts:
            pieces = split(text or "")
            sizes.append(len(pieces))
            for p in set(pieces).difference(codes):
                codes[p] = known + len(new)
                new.append(p)
            numbers.extend(map(codes.__getitem__, pieces))
        if new:
            self._learn(new)
        order = np.array(numbers, np.int64)
        counts = self.counts[order]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return _gather(self.ids, self.starts[order], counts), ends[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of a run of ids, and where each token's bytes begin and end."""
        lengths = self.lengths[ids]
        return _gather(self.vocabulary, self.offsets[ids], lengths).tobytes(), np.concatenate([[0], np.cumsum(lengths)])


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` for each start and count, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - counts), counts) + np.arange(total)]


def vocabulary_path(path: str | None = None) -> str:
    """The rank file to use: ``path``, or the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def sent_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """An encoder for the executors; each Python worker keeps it, with the pieces it has learnt."""
    return spark.sparkContext.broadcast(BytePairs(vocabulary_path(path)))


def encode_texts(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, as an array of ints.

    A null or empty text has no ids. Special tokens' names in a text are ordinary text. Input
    columns named ``ids`` are replaced.
    """
    bpe = sent_vocabulary(docs.sparkSession, vocabulary)

    def start():
        def ids_of(texts: list[bytes | None]) -> list[pa.Array]:
            ids, bounds = bpe.value.encode([t and t.decode() for t in texts])
            return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))]

        return ids_of

    return with_text_results(docs, text_col, "ids array<int>", start)


def decode_ids(tokens: DataFrame, ids_col: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ids stand for; null ids give empty bytes."""
    from pyspark.sql import types as T

    bpe, kept = sent_vocabulary(tokens.sparkSession, vocabulary), tokens.drop("decoded")

    def run(batches):
        for batch in batches:
            lists = pa.compute.fill_null(batch.column(ids_col), pa.scalar([], batch.column(ids_col).type))
            ends = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
            text, at = bpe.value.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            cut = at[ends]
            decoded = pa.array([text[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())]))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    sent = sent_vocabulary(spark)

    def start():
        def digests(texts: list[bytes | None]) -> list[pa.Array]:
            bpe = sent.value
            ids, bounds = bpe.encode([t and t.decode() for t in texts])
            text, at = bpe.decode(ids)
            spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
            words = ids.astype("<u4")
            return [
                pa.array([b - a for a, b in spans], pa.int64()),
                pa.array([hashlib.sha256(words[a:b].tobytes()).hexdigest() for a, b in spans]),
                pa.array([hashlib.sha256(text[at[a] : at[b]]).hexdigest() for a, b in spans]),
            ]

        return digests

    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return with_text_results(docs, "text", "n_tokens long, ids_sha256 string, decoded_sha256 string", start).drop("text")
