"""The text blocks of an HTML page, each with what encloses it."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style title noscript template textarea select button iframe svg object".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on within a block; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br img wbr input".split()
)
#: Words in class, id or role that mark a part of the page.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu modal nav navbar navigation newsletter notice popup promo related replies reply share sidebar side social sponsored subscribe widget".split()
)
MAIN_WORDS = frozenset("article body content entry main post story text".split())


@dataclass
class Block:
    """A run of text with no block element inside."""

    text: str
    tag: str
    around: frozenset[str]
    linked: float


def blocks(page: str) -> list[Block]:
    """All text blocks in page order, white space within each turned into single spaces.

    ``around`` has the names of all enclosing elements, ``+main`` and ``+aside`` where the class,
    id or role of one says so. ``linked`` is the share of characters inside links. Elements that
    are never closed end with the one around them.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    open_: dict[str, int] = {}
    parts: list[tuple[str, bool]] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = sum(len(p) for p, in_link in parts if in_link) / max(1, sum(len(p) for p, _ in parts))
            tag = next((name for name, _ in reversed(stack) if name not in INLINE), "")
            found.append(Block(text, tag, frozenset(k for k, n in open_.items() if n), linked))
        parts.clear()

    def close(name: str) -> None:
        while stack:
            last, marks = stack.pop()
            for m in (last, *marks):
                open_[m] -= 1
            if last == name:
                return

    at = 0
    while True:
        m = _TAG.search(page, at)
        text = page[at : m.start() if m else len(page)]
        if text:
            parts.append((text, bool(open_.get("a"))))
        if not m:
            break
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        ends, given = m[1] or m[4], m[3] or m[6] or ""
        if name in ("br", "img", "input"):
            parts.append((" ", False))
        if name not in INLINE:
            flush()
        if ends:
            if open_.get(name):
                close(name)
        elif name in HIDDEN:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not given.endswith("/"):
            if name not in INLINE and open_.get("p"):
                close("p")
            words = {w.lower() for v in _NAMES.findall(given) for w in _WORD.findall("".join(v))} if given else set()
            marks = tuple(mark for mark, known in (("+aside", ASIDE_WORDS), ("+main", MAIN_WORDS)) if words & known)
            stack.append((name, marks))
            for k in (name, *marks):
                open_[k] = open_.get(k, 0) + 1
    flush()
    return found
