"""Main text of web pages by tag-path ratios.

A page is read as a sequence of text blocks, each with the path of tags from the root to its leaf. Text
length and punctuation are summed per path: an article's paragraphs share one path with much text and many
sentence marks per block, while menus and notices have short, unpunctuated ones. Both ratios are multiplied,
smoothed over neighbouring blocks and compared with a threshold for the page. The element that holds most of
the selected text is widened to the article or main element around it and to all blocks whose own path passes
the threshold.

Inside it, parts without any selected block are judged by what they are: a heading, a short paragraph or a list
belongs to the article; a group of links or of bare labels, and what trails behind the last selected block in an element
without a meaning of its own, does not.

Elements that by name are never part of an article's text (navigation, forms, adverts, comments and so on) are left out.
A form or a class, id or role name does not count if most of the page's article text is directly in that element: it is
a wrapper, such as ``<div class="has-sidebar">``. A page takes time in proportion to its length, however broken it is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is not text of the page.
HIDDEN = frozenset("script style noscript template iframe svg canvas object head title textarea select option button".split())
# Elements that hold the frame of a page, not its article.
FRAME = frozenset("nav aside footer menu dialog".split())
# Words in class, id or role names that mark such parts.
FRAME_WORDS = frozenset(
    "nav navbar navigation menu sidebar aside footer breadcrumb breadcrumbs ad ads adv advert adverts advertisement "
    "sponsor sponsored promo promotion banner cookie cookies consent notice popup modal newsletter subscribe signup "
    "login share sharing social related recommended widget comment comments disqus replies respond pagination pager "
    "toolbar skip masthead contentinfo complementary search".split()
)
# Elements that do not end the block of text around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Starting one of these ends an open paragraph.
ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
# Starting one of these ends an open element of the same group, up to the list or table around it.
SIBLINGS = {"body": ("head",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table body html article section div main".split())

# Elements that say nothing about what they hold.
PLAIN = frozenset("div section center form fieldset".split())

# Quantifiers give nothing back, and a tag that is never closed takes the rest of the page, so no part is read twice.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDES = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_MARKS = re.compile(r"[.,;:!?。，！？]")


class _Element:
    """``path`` is the same for all elements with equal tags from the root. ``framed`` if it or an element above is surely
    frame; ``named`` is the nearest one that its name makes frame, ``landmark`` the outermost article or main element."""

    __slots__ = ("above", "depth", "framed", "landmark", "named", "path", "tag")

    def __init__(self, tag: str, path: int, framed: bool, named: bool, above: _Element | None):
        self.tag, self.path, self.framed, self.above = tag, path, framed, above
        self.depth = above.depth + 1 if above else 0
        self.named = self if named else above and above.named
        self.landmark = (above and above.landmark) or (self if tag in ("article", "main") else None)


@dataclass(frozen=True)
class Block:
    """A piece of text, the element that holds it, and whether most of it is in links."""

    element: _Element
    text: str
    linked: bool


def _is_frame(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in HIDDEN or tag in FRAME or (tag == "header" and not inside_article):
        return True
    return tag not in ("html", "body", "article", "main") and bool(_HIDES.search(attributes))


def _is_named_frame(tag: str, attributes: str) -> bool:
    if tag == "form":
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
    return not FRAME_WORDS.isdisjoint(re.split(r"[^a-z]+", names))


def _without_frames(blocks: list[Block]) -> list[Block]:
    """Leave out what is in elements that are frame by name, unless most of the text is directly in one."""
    length: Counter[_Element | None] = Counter()
    for b in [b for b in blocks if b.element.landmark] or blocks:
        length[b.element.named] += len(b.text)
    wrapper = next((e for e, n in length.items() if 2 * n > length.total()), None)
    around = set()
    while wrapper:
        around.add(wrapper)
        wrapper = wrapper.above
    return [b for b in blocks if b.element.named is None or b.element.named in around]


def text_blocks(page: str) -> tuple[list[Block], list[_Element]]:
    """Blocks of text in page order, frames left out, and all block-level elements, outer ones first."""
    here = _Element("", 0, False, False, None)
    elements, blocks = [here], []
    held, linked, in_link = [], 0, False
    open_tags, paths, unclosed = Counter(), {}, set()
    at = 0

    def flush():
        nonlocal linked
        if held:
            raw = "".join(held)
            text = " ".join(html.unescape(raw).split())
            if text and not here.framed:
                blocks.append(Block(here, text, 2 * linked > len(raw)))
            held.clear()
            linked = 0

    def leave(to: _Element) -> None:
        nonlocal here
        flush()
        while here is not to:
            open_tags[here.tag] -= 1
            here = here.above

    def close(tags: tuple[str, ...], scopes: frozenset[str] = frozenset()) -> None:
        """Close the nearest open element with one of the tags, unless one of the scopes is nearer."""
        if any(open_tags[t] for t in tags):
            found = here
            while found.above and found.tag not in tags and found.tag not in scopes:
                found = found.above
            if found.tag in tags:
                leave(found.above)

    def skip(tag: str, otherwise: int) -> int:
        """The place behind the end tag of an element that is left out whole."""
        end = None if tag in unclosed else re.compile(rf"</{re.escape(tag)}\s*+>", re.I).search(page, at)
        if not end:
            unclosed.add(tag)
        return end.end() if end else otherwise

    while at < len(page):
        m = _MARKUP.search(page, at)
        piece = page[at : m.start() if m else len(page)]
        held.append(piece)
        linked += len(piece) if in_link else 0
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                held.append(" ")
            elif not m[1] and (_is_frame(tag, m[3], True) or _is_named_frame(tag, m[3])):  # an inline advert or share link is left out whole
                at = skip(tag, at)
            elif tag == "a":
                in_link = not m[1]
            continue
        if m[1]:
            close((tag,))
            continue
        if tag in ENDS_P:
            close(("p",), SCOPES)
        if tag in SIBLINGS:
            close(SIBLINGS[tag], SCOPES)
        if tag in VOID or m[3].endswith("/"):
            flush()
            continue
        if tag in HIDDEN and tag != "head":  # raw text: tags inside it mean nothing
            flush()
            at = skip(tag, len(page))
            continue
        flush()
        framed = here.framed or _is_frame(tag, m[3], here.landmark is not None)
        here = _Element(tag, paths.setdefault((here.path, tag), len(paths) + 1), framed, _is_named_frame(tag, m[3]), here)
        open_tags[tag] += 1
        elements.append(here)
    flush()
    return _without_frames(blocks), elements


def path_scores(blocks: list[Block]) -> list[float]:
    """For each block, mean text length times mean number of sentence marks over all blocks with its path."""
    length, marks, times = Counter(), Counter(), Counter()
    for b in blocks:
        path = b.element.path, b.linked
        length[path] += len(b.text)
        marks[path] += len(_MARKS.findall(b.text))
        times[path] += 1
    ratio = {path: length[path] / n * (1 + marks[path]) / n for path, n in times.items()}
    return [ratio[b.element.path, b.linked] for b in blocks]


def _within(elements: list[_Element], top: _Element) -> set[_Element]:
    found = {top}
    for e in elements:
        if e.above in found:
            found.add(e)
    return found


def _unrelated(blocks: list[Block], chosen: Counter, last: int, elements: list[_Element]) -> set[_Element]:
    """Elements without selected text, next to some, that are menus, labels or trailing notes, and all inside them."""
    size, links, count, marks, first = Counter(), Counter(), Counter(), Counter(), {}
    for i, b in enumerate(blocks):
        size[b.element] += len(b.text)
        links[b.element] += len(b.text) * b.linked
        count[b.element] += 1
        marks[b.element] += len(_MARKS.findall(b.text))
        first.setdefault(b.element, i)
    for e in reversed(elements):
        if e.above and e in first:
            for sums in (size, links, count, marks):
                sums[e.above] += sums[e]
            first[e.above] = min(first.get(e.above, first[e]), first[e])
    out = set()
    for e in elements:
        beside = e.above and e in first and not chosen[e] and chosen[e.above]
        labels = e.tag in PLAIN and ((count[e] > 1 and not marks[e]) or first.get(e, 0) > last)
        if e.above in out or (beside and (2 * links[e] > size[e] or labels)):
            out.add(e)
    return out


def main_text(page: str | None) -> str:
    """The article's blocks joined by blank lines; empty for a null page or one without text."""
    blocks, elements = text_blocks(page or "")
    if not blocks:
        return ""
    fused = path_scores(blocks)
    smooth = [sum(fused[max(0, i - 1) : i + 2]) / len(fused[max(0, i - 1) : i + 2]) for i in range(len(fused))]
    threshold = 0.5 * sum(smooth) / len(smooth)
    chosen: Counter[_Element] = Counter()
    held = Counter(b.element for b in blocks)
    for b, score in zip(blocks, smooth):
        if score >= threshold:
            chosen[b.element] += len(b.text)
    total = chosen.total()
    for e in reversed(elements):
        if e.above:
            chosen[e.above] += chosen[e]
            held[e.above] += held[e]
    # The innermost element that holds nearly all of the selected text, unless that is a single block.
    article = max((e for e in elements if chosen[e] >= 0.9 * total), key=lambda e: e.depth)
    if article.above and held[article] == sum(b.element is article for b in blocks):
        article = article.above
    # What else the article has: its title and lead, or a short section next to a long one.
    article = article.landmark or article
    rest = Counter(b.element for b, score in zip(blocks, fused) if score >= threshold and (article.tag not in ("article", "main") or b.element.landmark))
    wanted = rest.total()
    for e in reversed(elements):
        if e.above:
            rest[e.above] += rest[e]
    while rest[article] < wanted:
        article = article.above
    inside = _within(elements, article)
    # By its own path, not by its neighbours, a block shows that the elements around it belong to the article.
    own: Counter[_Element] = Counter(b.element for b, score in zip(blocks, fused) if score >= threshold)
    for e in reversed(elements):
        if e.above:
            own[e.above] += own[e]
    last = max((i for i, score in enumerate(fused) if score >= threshold), default=len(blocks))
    inside -= _unrelated(blocks, own, last, elements)
    return "\n\n".join(b.text for b in blocks if b.element in inside)


def extract(page: str | Column) -> Column:
    """Main text of each page in a column of HTML."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return text(page)
