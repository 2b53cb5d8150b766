"""Main text of web pages by tag-path ratios.

Every block of text belongs to the path of tags from the root to it.  Blocks
of one path mostly play one role, so a page's text length and punctuation are
added up per path, fused into one score and smoothed over the neighbouring
paths of the page.  Paths that score well below the page's typical text, such
as menus and footers, are not content.  A heading belongs to the text that
follows it.  Where the page marks its article, and the article holds most of
the content by these scores, all of the article is kept and nothing else.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Paths of content score at least this share of the page's typical text.
CONTENT_SCORE = 0.15
# A quoted attribute may hold a ">".
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?。、！？]")
_SPACE = re.compile(r"\s+")
# Elements whose text is never shown, and elements that are not the article.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
_AROUND = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr label ins del big br img".split())
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center"}
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_ARTICLE = {"article", "main"}
_SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Words in a class, id or role that mark text around the article.
_AROUND_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disclaimer "
    "footer header menu nav navbar navigation newsletter notice notices popup promo promoted promotion related reply replies respond share "
    "sharing sidebar social sponsor sponsored subscribe widget".split()
)


def _is_around(tag: str, attributes: str) -> bool:
    if tag in _AROUND:
        return True
    if "=" not in attributes or tag in ("html", "body", *_ARTICLE, *_HEADINGS):
        return False
    names = " ".join("".join(found) for found in _NAMED.findall(attributes)).lower()
    return not _AROUND_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


@dataclass
class _Element:
    """An open element; its ``label`` tells containers of different classes apart."""

    tag: str
    label: str
    hidden: bool
    titled: bool = False


def _opened(tag: str, attributes: str, stack: list[_Element]) -> _Element:
    label = tag
    if tag in _CONTAINERS and (found := _CLASS.search(attributes)):
        label = f"{tag}.{found[1] or found[2] or found[3]}"
    parent = stack[-1] if stack else _Element("", "", False)
    # Of an article's own header, the title is part of the article.
    titled = parent.titled or tag == "header" and not parent.hidden and any(e.tag in _ARTICLE for e in stack)
    if titled and tag in _HEADINGS:
        return _Element(tag, label, False)
    return _Element(tag, label, parent.hidden or _is_around(tag, attributes), titled)


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Text blocks outside menus, notices and the like: (tag path, text).

    The path leaves out inline markup, but ends in ``a`` if all of the text is
    a link.
    """
    found: list[tuple[tuple[str, ...], str]] = []
    stack: list[_Element] = []
    path: tuple[str, ...] = ()
    pieces: list[str] = []
    linked = True

    def flush() -> None:
        nonlocal path, linked
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        if text:
            found.append(((*path, "a") if linked else path, text))
        pieces.clear()
        path, linked = (), True

    def add(text: str) -> None:
        nonlocal path, linked
        if text and not (stack and stack[-1].hidden):
            if not text.isspace():
                path = path or tuple(e.label for e in stack if e.tag not in _INLINE and e.tag != "a")
                linked = linked and any(e.tag == "a" for e in stack)
            pieces.append(text)

    at = 0
    while match := _MARKUP.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in _RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "br":
            add(" ")
        if tag not in _INLINE:
            flush()
        if tag in _VOID or tag in _RAW or attributes.endswith("/"):
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if tag in _SELF_CLOSING or tag not in _INLINE:
            # An open paragraph or item ends where the next block begins.
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag in _CONTAINERS or stack[i].tag in ("ul", "ol", "dl", "blockquote")), -1)
            for i in range(depth + 1, len(stack)):
                if stack[i].tag == "p" or stack[i].tag == tag and tag in _SELF_CLOSING:
                    del stack[i:]
                    break
        stack.append(_opened(tag, attributes, stack))
    add(page[at:])
    flush()
    return found


def content_paths(found: list[tuple[tuple[str, ...], str]]) -> set[tuple[str, ...]]:
    """The tag paths whose text reads like the page's content, headings left out."""
    length: dict[tuple, int] = defaultdict(int)
    marks: dict[tuple, int] = defaultdict(int)
    nodes: dict[tuple, int] = defaultdict(int)
    for path, text in found:
        if path[-1:] and path[-1] in _HEADINGS:
            continue
        length[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        nodes[path] += 1
    ratio = {p: math.log(length[p] / nodes[p] * (1 + marks[p] / nodes[p])) for p in length}
    prose: dict[tuple, list[tuple]] = defaultdict(list)  # by container; links tell nothing about the text around them
    for path in ratio:
        if path[-1:] != ("a",):
            prose[_container(path)].append(path)
    score = dict(ratio)
    for paths in prose.values():
        for before, path, after in zip([paths[0], *paths], paths, [*paths[1:], paths[-1]], strict=False):
            score[path] = max(ratio[path], (ratio[before] + 2 * ratio[path] + ratio[after]) / 4)
    typical = sum(ratio[p] * length[p] for p in ratio) / max(1, sum(length.values()))
    return {p for p in ratio if score[p] >= typical + math.log(CONTENT_SCORE)}


def _container(path: tuple[str, ...]) -> tuple[str, ...]:
    depth = next((i for i in range(len(path), 0, -1) if path[i - 1].split(".")[0] in _CONTAINERS), 0)
    return path[:depth]


def _in_reading_order(found: list[tuple[tuple[str, ...], str]], content: set[tuple[str, ...]]) -> list[int]:
    """Blocks of content, with the headings that lead to them and short text in between.

    Links that don't read like content stay out.
    """
    kept: list[int] = []
    waiting: list[int] = []
    top, followed = "", False
    for i, (path, _) in enumerate(found):
        last = path[-1] if path else ""
        if path in content:
            kept += [*waiting, i]
            waiting = []
        elif last in _HEADINGS:
            if not kept and followed and last <= top:
                waiting = []
            top = top if waiting else last
            followed = False
            waiting.append(i)
        else:
            followed = True
            if (waiting or kept) and last != "a":
                waiting.append(i)
    return kept if content else waiting


def main_text(page: str | None) -> str:
    """The page's article, one block a line; empty if there is none."""
    found = blocks(page or "")
    content = content_paths(found)
    marked = [i for i, (path, _) in enumerate(found) if any(label.split(".")[0] in _ARTICLE for label in path)]
    inside = sum(len(found[i][1]) for i in marked if found[i][0] in content)
    if marked and 2 * inside >= sum(len(text) for path, text in found if path in content):
        kept = marked
    else:
        kept = _in_reading_order(found, content)
    return "\n".join(found[i][1] for i in kept)


def extract(page: Column) -> Column:
    """The main text of each page; null and empty pages give an empty text."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(value.as_py()) for value in batch], pa.string())

    return run.asNondeterministic()(page.cast("string"))
