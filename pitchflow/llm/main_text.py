"""The main text of web pages: a conditional random field labels each text block.

A page is a chain of blocks. Features of a block are the elements around it and the look of its
text; weights between neighbours make the labels of a page agree. The weights are trained on
labelled pages, and the best labelling of a page is found by Viterbi's method.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchflow.llm.html_blocks import Block, blocks
from pitchflow.llm.texts import with_text_results
from pitchflow.session import read_table

AROUND = ("article", "main", "nav", "header", "footer", "aside", "form", "ul", "table", "figure", "section", "dialog", "+main", "+aside")
N_FEATURES = len(AROUND) + 10


def features(block: Block) -> list[float]:
    """A block's features: what is around it, then its tag and its text."""
    words = block.text.count(" ") + 1
    return [
        *[float(name in block.around) for name in AROUND],
        1.0,
        float(block.tag in ("p", "blockquote", "pre")),
        float(block.tag in ("h1", "h2", "h3", "h4")),
        block.linked,
        float(words >= 4),
        float(words >= 10),
        float(words >= 30),
        float(block.text[-1] in ".!?:;\"'”»"),
        float("©" in block.text),
        float("article" in block.around and "+aside" not in block.around),
    ]


class Chain:
    """A linear-chain conditional random field with two labels: 1 for main text, 0 for the rest."""

    def __init__(self) -> None:
        self.weights, self.steps = np.zeros((N_FEATURES, 2)), np.zeros((2, 2))

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 300, rate: float = 0.5, ridge: float = 1e-4) -> Chain:
        """Climb the likelihood of labelled pages, each given as features and labels."""
        longest = max(len(y) for _, y in pages)
        x, y, real = np.zeros((longest, len(pages), N_FEATURES)), np.zeros((longest, len(pages)), int), np.zeros((longest, len(pages), 1))
        for i, (f, labels) in enumerate(pages):
            x[: len(labels), i], y[: len(labels), i], real[: len(labels), i] = f, labels, 1
        wanted = np.eye(2)[y] * real
        pairs = np.einsum("tpa,tpb->ab", wanted[:-1], wanted[1:])
        total = real.sum()
        for _ in range(rounds):
            score, steps = np.exp(np.clip(x @ self.weights, -30, 30)), np.exp(self.steps)
            ahead, back = [score[0] / score[0].sum(axis=1, keepdims=True)], [np.ones((len(pages), 2))]
            for t in range(1, longest):
                a = np.where(real[t] > 0, (ahead[-1] @ steps) * score[t], ahead[-1])
                ahead.append(a / a.sum(axis=1, keepdims=True))
            for t in range(longest - 1, 0, -1):
                b = np.where(real[t] > 0, (back[-1] * score[t]) @ steps.T, back[-1])
                back.append(b / b.sum(axis=1, keepdims=True))
            ahead, back = np.array(ahead), np.array(back[::-1])
            share = ahead * back
            share = share / share.sum(axis=2, keepdims=True) * real
            both = ahead[:-1, :, :, None] * steps * (score[1:] * back[1:])[:, :, None, :]
            both = (both / both.sum(axis=(2, 3), keepdims=True) * real[1:, :, :, None]).sum(axis=(0, 1))
            self.weights += rate * (np.einsum("tpf,tpl->fl", x, wanted - share) / total * 10 - ridge * self.weights)
            self.steps += rate * ((pairs - both) / total * 10 - ridge * self.steps)
        return self

    def decode(self, x: np.ndarray) -> list[int]:
        """The most likely labels of a page's blocks."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        scores = (x @ self.weights).tolist()
        (a, b), came = scores[0], []
        for p, q in scores[1:]:
            came.append((a + s00 < b + s10, a + s01 < b + s11))
            a, b = max(a + s00, b + s10) + p, max(a + s01, b + s11) + q
        label = int(b > a)
        out = [label]
        for step in reversed(came):
            label = int(step[label])
            out.append(label)
        return out[::-1]


# Page parts whose role is known; {w} stands for a few words, {s} for sentences. Training pages
# are put together from them, so that any of the usual ways to mark up a page is known.
_REST = """
<nav><ul><li><a href="#">{w}</a></li><li><a href="#">{w}</a></li><li><a href="#">{w}</a></li></ul></nav>
<div class="menu"><a href="#">{w}</a> <a href="#">{w}</a></div>
<ul class="nav"><li><a href="#">{w}</a><li><a href="#">{w}</a></ul>
<header><a href="#">{w}</a><p>{w}</p></header>
<header class="site-header"><h1>{w}</h1><div>{w}</div></header>
<div class="ad">{s}</div>
<div class="ad">{w}</div>
<div class="advert"><p>{s}</p></div>
<div class="cookie-notice">{s}<a href="#">{w}</a></div>
<div role="dialog" class="notice"><p>{s}</p></div>
<dialog><p>{s}</p></dialog>
<aside><h3>{w}</h3><p>{s}</p></aside>
<aside><ul><li><a href="#">{w}</a></li><li><a href="#">{w}</a></li></ul></aside>
<div class="sidebar"><h3>{w}</h3><p>{s}</p></div>
<div id="related"><h3>{w}</h3><a href="#">{w}</a></div>
<form action="#"><label>{w}</label><input name="q"><p>{s}</p></form>
<section class="comments"><h2>{w}</h2><div><b>{w}</b><p>{s}</p></div><div><b>{w}</b><p>{s}</p></div></section>
<div id="comments"><div class="comment"><p>{s}</p></div></div>
<ol class="comment-list"><li>{s}</li><li>{s}</li></ol>
"""
_LAST = """
<footer>&copy; {w} {s}</footer>
<footer><p>{s}</p><a href="#">{w}</a></footer>
<div class="footer">&copy; {w}</div>
<div id="footer"><p>{s}</p></div>
"""
_TEXT = """
<p>{s}</p>
<p>{s}</p>
<p>{s} <a href="#">{w}</a> {s}</p>
<p>{w}</p>
<p><b>{s}<br>
<h2>{w}</h2>
<blockquote>{s}</blockquote>
<ul><li>{s}</li><li>{w}</li></ul>
<pre>{w}</pre>
<table><tr><td>{w}</td><td>{w}</td></tr></table>
<figure><figcaption>{s}</figcaption></figure>
<div>{s}</div>
"""
_FRAMES = """
<article>{t}</article>
<article>{t}</article>
<main>{t}</main>
<main><article>{t}</article></main>
<div class="content">{t}</div>
<div id="post">{t}</div>
<section class="story">{t}</section>
<div>{t}</div>
"""


def labelled_pages(n: int = 300, seed: int = 0) -> list[tuple[str, list[int]]]:
    """Made-up pages in many kinds of markup, with the label of each block."""
    rng = random.Random(seed)
    rest, last, text, frames = (part.strip().split("\n") for part in (_REST, _LAST, _TEXT, _FRAMES))

    def word() -> str:
        return "".join(rng.choice("aeioustrnlmd") for _ in range(rng.randint(2, 9)))

    def filled(part: str) -> str:
        while "{w}" in part:
            part = part.replace("{w}", " ".join(word() for _ in range(rng.randint(1, 4))), 1)
        while "{s}" in part:
            part = part.replace("{s}", " ".join(word() for _ in range(rng.choice((1, 3, 8, 20, 60)))).capitalize() + rng.choice("...?!"), 1)
        return part

    pages = []
    for _ in range(n):
        frame = rng.choice(frames)
        before, after = (filled("".join(rng.sample(rest, rng.randint(0, 3)))) for _ in range(2))
        inner = filled("<h1>{w}</h1>" * (rng.random() < 0.8) + "".join(rng.choice(text) for _ in range(rng.randint(1, 9))))
        if rng.random() < 0.2:  # something foreign in the middle of the text
            inner += f"<!--0-->{filled(rng.choice(rest))}<!--1-->" + filled("<p>{s}</p>")
        after += filled(rng.choice(last)) * (rng.random() < 0.8)
        labels, page, label = [], "", 0
        for piece, of in ((before, 0), (frame.replace("{t}", inner), 1), (after, 0)):
            for k, part in enumerate(piece.replace("<!--0-->", "\0").replace("<!--1-->", "\0").split("\0")):
                page += part
                label = of if k % 2 == 0 else 0
                labels += [label] * (len(blocks(page)) - len(labels))
        pages.append((page, labels))
    return pages


def trained() -> Chain:
    """The field trained on :func:`labelled_pages`."""
    pages = [(np.array([features(b) for b in blocks(page)]), np.array(labels)) for page, labels in labelled_pages() if labels]
    return Chain().fit(pages)


def main_text(page: str, chain: Chain) -> str:
    """The page's main text, one line for each block."""
    found = blocks(page)
    if not found:
        return ""
    labels = chain.decode(np.array([features(b) for b in found]))
    return "\n".join(b.text for b, label in zip(found, labels, strict=True) if label)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its length in characters.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and readers'
    comments are left out. A null or empty page, and one without main text, gives an empty
    string. Markup that is never closed is read to the end. Input columns named like a result
    are replaced.
    """
    chain = pages.sparkSession.sparkContext.broadcast(trained())

    def start():
        def extracted(texts: list[bytes | None]) -> list[pa.Array]:
            found = [main_text(t.decode(), chain.value) if t else "" for t in texts]
            return [pa.array(found, pa.string()), pa.array([len(f) for f in found], pa.int64())]

        return extracted

    return with_text_results(pages, html_col, "text string, n_chars long", start)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
