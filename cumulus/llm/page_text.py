"""Extracts the main text of web pages by the ratios of their tag paths.

Every text node has a path of tags from the root. Nodes are summed by the path
of the element that contains them as a section, as text length and punctuation
per node. Both ratios are smoothed with those of the enclosing section and
fused; the best section leads to the article, which is kept as a whole, short
texts included, but for boxes of links. Elsewhere, sections far below the best
one are no content. Regions that HTML or their class names as something else
(menus, notices, adverts, forms, comments) are not counted, unless an article
lies inside, or a form holds most of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[a-zA-Z/][^<>]*\Z""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "template", "noscript", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that are never main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object"}
SECTION = {"html", "body", "main", "article", "section", "div", "td"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "svg", "time", "tt", "u", "var"} | VOID - {"hr"}
#: Words in a class, id or role that mark a region as something else than the article.
OTHER = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
PUNCTUATION = re.compile(r"[.,;:!?。，！？]")
#: Outside the article, sections below this share of the best fused ratio are no content.
LEAST_SHARE = 0.02


def _is_other(name: str, attributes: str, stack: list[str]) -> bool:
    if name in ASIDE or name == "header" and not {"article", "main"} & set(stack):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    words = {w for found in NAMED.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(found).lower())}
    return bool(words & OTHER)


@dataclass
class Region:
    """An element that is named as something else than the article."""

    name: str
    holds_article: bool = False
    length: int = 0


@dataclass(frozen=True)
class Block:
    """Text between two tags that break lines: its section, how much of it is links, and the regions around it."""

    path: tuple[str, ...]
    text: str
    linked: int
    headline: bool
    regions: tuple[Region, ...]


def all_blocks(page: str) -> list[Block]:
    """Text blocks in page order."""
    out: list[Block] = []
    stack: list[str] = []
    regions: list[tuple[int, Region]] = []  # with the depth of the stack where each begins
    parts: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            last = max((i for i, tag in enumerate(stack) if tag in SECTION), default=-1)
            out.append(Block(tuple(stack[: last + 1]), text, linked, "h1" in stack, tuple(r for _, r in regions)))
            for _, region in regions:
                region.length += len(text)
        parts, linked = [], 0

    def leave(name: str) -> None:
        while stack.pop() != name:
            pass
        while regions and regions[-1][0] > len(stack):
            regions.pop()

    while True:
        found = TAG.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if "a" in stack else 0
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        name, closed = found[2].lower(), found[3].endswith("/")
        if name not in INLINE:
            close()
        if name == "br":
            parts.append(" ")
        if found[1]:
            if name in stack:
                leave(name)
        elif name in RAW:
            # Only drawings can end within their first tag.
            end = None if name == "svg" and closed else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else at if name == "svg" else len(page)
        elif name not in VOID and not closed:
            if name not in INLINE and stack and stack[-1] == "p":
                leave("p")
            if name in ("article", "main"):
                for _, region in regions:
                    region.holds_article = True
            stack.append(name)
            if _is_other(name, found[3], stack[:-1]):
                close()
                regions.append((len(stack), Region(name)))
    close()
    return out


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int, bool]]:
    """The text blocks outside of regions that are something else: section path, text, length of links, headline or not."""
    found = all_blocks(page)
    total = sum(len(b.text) for b in found)
    return [(b.path, b.text, b.linked, b.headline) for b in found if all(r.holds_article or r.name == "form" and 2 * r.length > total for r in b.regions)]


def main_text(page: str | None) -> str:
    """The article of a page: one line per block, white space within a block as single spaces."""
    found = blocks(page or "")
    inner = [b for b in found if "article" in b[0] or "main" in b[0]]
    found = inner or found
    sums: dict[tuple[str, ...], list[float]] = {}
    for path, text, linked, _ in found:
        total = sums.setdefault(path, [0, 0, 0, 0])
        total[0] += max(len(text) - linked, 0)
        total[1] += len(PUNCTUATION.findall(text)) * (linked < len(text))
        total[2] += 1
        total[3] += linked
    ratio = {path: (length / n, marks / n) for path, (length, marks, n, _) in sums.items()}

    def fused(path: tuple[str, ...]) -> float:
        around = next((ratio[path[:k]] for k in range(len(path) - 1, 0, -1) if path[:k] in ratio), ratio[path])
        length, marks = ((3 * own + outer) / 4 for own, outer in zip(ratio[path], around))
        return length * (1 + marks)

    score = {path: fused(path) for path in ratio}
    best = max(score, key=score.get, default=())
    root = next((tag for tag in ("article", "main") if tag in best), None)

    def is_content(path: tuple[str, ...]) -> bool:
        if path != best and sums[path][3] > sums[path][0]:
            return False
        inside = root in path if root else path[: len(best)] == best
        return inside or score[path] >= LEAST_SHARE * score[best]

    return "\n".join(text for path, text, _, headline in found if headline or is_content(path))


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text (empty if there is none) and n_chars (code points).

    NULL pages count as empty; broken markup is read as far as it goes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
