"""Logistic context mixing: the probability of whole texts, bit by bit.

For each bit several predictors look up how often it was 0 and 1 in the training texts after the
same context: the last bytes, the word so far, or this with the word before. Their predictions are
weighted in the logistic domain. A gate, made of the bit's place in its byte and of how many of the
longer contexts were seen before, chooses the weights. Each text starts with equal weights, which
adapt after every bit.
"""

from __future__ import annotations

import numpy as np

from pitchflow.llm.texts import SPACED, Words

#: Context lengths in bytes; the word so far, and this with the word before, come after these.
ORDERS = (2, 4)
PREDICTORS = len(ORDERS) + 2
#: Predictors whose contexts the gate asks for.
GATES = (1, 2, 3)
#: Weights of a new text, and how fast they adapt.
START, RATE = 0.3, 0.02
#: Log odds are kept in steps of one over this.
STEPS = 16
#: The byte after a text's last word. It isn't in the words, as it is white space.
END = 10

_STEP, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(64, _STEP))
#: Bytes of each text that are looked up at once.
_SPAN = 32
#: Bytes whose contexts are counted at once.
_COUNTED = 1 << 18


class Spelled:
    """Texts as bytes: words with one space between them, and an end.

    Text ``d`` is ``bytes[first[d]:first[d + 1]]``. ``word`` and ``pair`` are hashes of the word
    before each byte so far, without and with the word before it.
    """

    def __init__(self, words: Words):
        b = np.frombuffer(words.text, np.uint8).copy()
        ends = words.begins[1:] - 1
        b[ends] = END
        kept = b != 0x20
        full = np.flatnonzero(np.diff(words.first))
        between = np.ones(len(words.starts), bool)
        between[words.first[full]] = False
        kept[words.starts[between] - 1] = True
        self.bytes = b[kept]
        self.first = np.concatenate([[0], np.flatnonzero(self.bytes == END) + 1])
        stops = np.flatnonzero((self.bytes == 0x20) | (self.bytes == END)) + 1  # each word with its stop
        begins = np.concatenate([[0], stops[:-1]])
        sizes = stops - begins
        place = np.arange(len(self.bytes)) - np.repeat(begins, sizes)
        sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum((self.bytes + np.uint64(1)) * _POWERS[np.minimum(place, 63)], out=sums[1:])
        word = sums[:-1] - np.repeat(sums[begins], sizes)
        before = np.concatenate([[np.uint64(0)], (sums[stops] - sums[begins])[:-1]])
        before[np.searchsorted(begins, self.first[:-1])] = 0
        self.word = _short(word)
        self.pair = _short(word + np.repeat(before * _SPREAD, sizes) + _STEP)


def _short(h: np.ndarray) -> np.ndarray:
    return ((h * _SPREAD) >> np.uint64(32)).astype(np.uint32)


def _cells(last: list[np.ndarray], word: np.ndarray, pair: np.ndarray, now: np.ndarray, rows: int) -> np.ndarray:
    """The first cells of both rows, out of ``rows``, that each predictor has for each byte ``now``.

    ``last`` has the bytes before it, the nearest first, as numbers from 1; 0 is before the text.
    """
    out = np.empty((PREDICTORS, 2, *now.shape), np.int32)
    high = ((now >> 4).astype(np.uint32) + np.uint32(1)) * np.uint32(0x85EBCA6B)
    h, k = np.zeros(now.shape, np.uint32), 0
    for n, byte in enumerate(last, 1):
        h = (h + byte) * np.uint32(0x2C9277B5)
        if n in ORDERS:
            _rows(h, high, rows, out[k])
            k += 1
    for h in (word, pair):
        _rows(h, high, rows, out[k])
        k += 1
    return out


def _rows(h: np.ndarray, high: np.ndarray, rows: int, out: np.ndarray) -> None:
    for half, x in enumerate((h, h ^ high)):
        x = (x ^ (x >> np.uint32(15))) * np.uint32(0x9E3779B1)
        out[half] = (x >> np.uint32(33 - rows.bit_length())) << np.uint32(4)


def count_halves(texts: list[bytes | None], counts: np.ndarray) -> None:
    """Add the half bytes of all texts to ``counts``: predictors x rows x the 16 values of half a byte.

    The number of rows is a power of 2.
    """
    spelled = Spelled(Words(texts, SPACED))
    begins = np.repeat(spelled.first[:-1], np.diff(spelled.first))
    flat = counts.reshape(PREDICTORS, -1)
    for low in range(0, len(spelled.bytes), _COUNTED):
        at = np.arange(low, min(low + _COUNTED, len(spelled.bytes)))
        b, own = spelled.bytes[at], begins[at]
        last = [np.where(at - k >= own, spelled.bytes[np.maximum(at - k, 0)] + np.uint32(1), np.uint32(0)) for k in range(1, ORDERS[-1] + 1)]
        cells = _cells(last, spelled.word[at], spelled.pair[at], b, counts.shape[1])
        for k in range(PREDICTORS):
            for half, value in enumerate((b >> 4, b & 15)):
                np.add.at(flat[k], cells[k, half].astype(np.int64) + value, counts.dtype.type(1))


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Turn rows of 16 counts into log odds of each bit, in 8-bit steps.

    Cell 1 of a row has the first bit, 2 and 3 the second after each value of the first, and so on.
    """
    odds, n = np.zeros(counts.shape, np.int8), counts.astype(np.float32)
    for bits in (3, 2, 1, 0):
        pairs = n.reshape(-1, 1 << bits, 2)
        found = np.log((pairs[:, :, 1] + np.float32(0.3)) / (pairs[:, :, 0] + np.float32(0.3)))
        odds[:, 1 << bits : 2 << bits] = np.clip(np.rint(found * STEPS), -127, 127)
        n = pairs.sum(axis=2)
    return odds


class Speller:
    """Gives log10 probabilities of texts."""

    def __init__(self, odds: np.ndarray):
        """``odds`` has the rows of :func:`log_odds` for each predictor."""
        self.rows, self.odds = odds.shape[1], odds.reshape(PREDICTORS, -1)

    def log10(self, parts: list[Spelled]) -> np.ndarray:
        """The log10 probability of each text of all parts.

        All texts are read side by side, as each one's weights depend on all its bits before.
        """
        b, word, pair = (np.concatenate([getattr(p, name) for p in parts]) for name in ("bytes", "word", "pair"))
        sizes = np.concatenate([np.diff(p.first) for p in parts])
        first = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        sizes, first = sizes[order], first[order]
        out, gates = np.zeros(len(sizes)), len(GATES) + 1
        weights = np.full((PREDICTORS, gates * 8 * len(sizes)), START, np.float32)
        at = 0
        while at < sizes[0]:
            n = int(np.searchsorted(-sizes, -at))  # texts that go on
            span = min(max(_SPAN, 20_000 // n), int(sizes[0]) - at)
            places = at + np.arange(-ORDERS[-1], span)[:, None]
            spots = np.clip(first[:n] + places, 0, len(b) - 1)
            near = np.where(places >= 0, b[spots] + np.uint32(1), np.uint32(0))
            spots, now = spots[ORDERS[-1] :], b[spots[ORDERS[-1] :]]
            cells = _cells([near[ORDERS[-1] - k : len(near) - k] for k in range(1, ORDERS[-1] + 1)], word[spots], pair[spots], now, self.rows)
            x = np.empty((span, PREDICTORS, 8, n), np.float32)
            sign = np.empty((span, 8, n), np.float32)
            for bit in range(8):
                value = now >> 4 if bit < 4 else now & 15
                node = (16 | value) >> (4 - bit % 4)
                sign[:, bit] = ((value >> (3 - bit % 4)) & 1) * np.float32(2) - 1
                for k in range(PREDICTORS):
                    x[:, k, bit] = self.odds[k].take(cells[k, bit // 4] + node)
            x *= np.float32(1 / STEPS)
            gate = sum((x[:, k] != 0).astype(np.int32) for k in GATES)
            gate = gate * np.int32(8 * len(sizes)) + (np.arange(8, dtype=np.int32)[:, None] * np.int32(len(sizes)) + np.arange(n, dtype=np.int32))
            losses = np.zeros((span, n), np.float32)
            going = np.searchsorted(-sizes, -(at + np.arange(span)))
            for t, m in enumerate(going.tolist()):
                inputs, own, s = x[t, :, :, :m], gate[t, :, :m], sign[t, :, :m]
                used = weights.take(own, axis=1)
                mixed = np.einsum("kbn,kbn->bn", used, inputs)
                mixed *= s
                odds = np.exp(-np.clip(mixed, -10, 10))
                all_ = odds + 1
                losses[t, :m] = np.multiply.reduce(all_, axis=0)
                odds /= all_
                odds *= s
                odds *= np.float32(RATE)
                used += inputs * odds
                weights[:, own] = used
            losses[losses == 0] = 1
            out[:n] -= np.log10(losses).sum(axis=0, dtype=np.float64)
            at += span
        back = np.empty(len(out))
        back[order] = out
        return back
