"""Token counts of the sections of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens than a model sees. Here the whole text is encoded
once, each token's character span is found from its bytes, and the spans are joined with the
sections they lie in. A token that crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.llm.bpe import sent_vocabulary
from pitchflow.llm.texts import with_text_results
from pitchflow.session import read_table

#: Which section gets a token that lies in several: the one with its first character, or the one
#: with most of its characters (the first of equals).
RULES = ("first", "most")


def line_sections(text: str) -> np.ndarray:
    """Each line with its line break: rows of start and end, in characters."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(chars == 10) + 1
    if len(chars) and (not len(ends) or ends[-1] < len(chars)):
        ends = np.append(ends, len(chars))
    return np.stack([np.concatenate([[0], ends[:-1]])[: len(ends)], ends], axis=1)


def attribute(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token, or -1; sections are in order and don't overlap."""
    if not len(sections) or not len(starts):
        return np.full(len(starts), -1)
    first = np.searchsorted(sections[:, 1], starts, side="right")  # the first section that ends after the token's start
    last = np.searchsorted(sections[:, 0], ends, side="left") - 1  # the last one that begins before its end
    if rule == "first":
        at = np.minimum(first, len(sections) - 1)
        return np.where((first < len(sections)) & (sections[at, 0] <= starts), first, -1)
    out = np.where(first <= last, first, -1)
    for i in np.flatnonzero(first < last):
        own = sections[first[i] : last[i] + 1]
        out[i] = first[i] + np.argmax(np.minimum(own[:, 1], ends[i]) - np.maximum(own[:, 0], starts[i]))
    return out


def count_section_tokens(
    docs: DataFrame,
    text_col: str = "text",
    sections: Callable[[str], np.ndarray] = line_sections,
    rule: str = "first",
    vocabulary: str | None = None,
) -> DataFrame:
    """Add ``n_tokens`` of the whole text and ``sections``: start, end and tokens of each.

    ``sections`` maps a text to rows of start and end in characters, in order, without overlaps;
    ``rule`` is one of :data:`RULES`. A token's characters are all those it holds a byte of.
    Tokens outside all sections count only in ``n_tokens``. A null or empty text has no tokens
    and no sections. Input columns named like a result are replaced.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}")
    sent = sent_vocabulary(docs.sparkSession, vocabulary)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())]))

    def start():
        def counted(texts: list[bytes | None]) -> list[pa.Array]:
            strings = [(t or b"").decode() for t in texts]
            bpe = sent.value
            ids, bounds = bpe.encode(strings)
            ends = np.cumsum(bpe.lengths[ids])
            rows, bounds_of_rows, begins = [], [0], 0
            for k, text in enumerate(strings):
                raw = np.frombuffer(texts[k] or b"", np.uint8)
                chars = np.cumsum((raw & 0xC0) != 0x80)  # at each byte, the 1-based number of its character
                byte_ends = ends[bounds[k] : bounds[k + 1]] - begins
                byte_starts = np.concatenate([[0], byte_ends[:-1]])[: len(byte_ends)]
                parts = sections(text)
                at = attribute(chars[byte_starts] - 1, chars[byte_ends - 1], parts, rule)
                rows.append(np.column_stack([parts, np.bincount(at[at >= 0], minlength=len(parts))]))
                bounds_of_rows.append(bounds_of_rows[-1] + len(parts))
                begins += len(raw)
            flat = np.concatenate(rows).astype(np.int64)
            structs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(kind.value_type))
            return [pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(pa.array(bounds_of_rows, pa.int32()), structs)]

        return counted

    return with_text_results(docs, text_col, "n_tokens long, sections array<struct<start:long,end:long,n_tokens:long>>", start)


def document_section_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    counted = count_section_tokens(docs)
    return counted.select("doc_id", "n_tokens", F.size("sections").cast("long").alias("n_sections"), F.transform("sections", lambda s: s["n_tokens"]).alias("section_tokens"))
