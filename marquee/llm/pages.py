"""The main text of web pages, by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides a block
by its place in the page, the share of its text that lies in links, its length
and its share of stop words. Blocks too short or too plain to decide are left
open; the second pass gives them the label of the nearest decided block before or
after them in the same part of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.words import as_bytes, map_batches

#: Very frequent function words of the languages that pages come in.
STOP_WORDS = frozenset(
    # English
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one you were all"
    # German
    " der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach bei"
    # French
    " le la les et des en un une du dans est que pour qui par plus pas au sur ne se ce il sont avec son"
    # Spanish
    " el de los las y que del se por con una su para al lo como más o pero sus le ha me sin sobre este ya entre cuando".split()
)

#: Elements whose content is never shown as text.
UNSEEN = "script|style|noscript|template|title|textarea|select|svg|iframe|object|math|button"
#: Elements that hold something other than the article.
ASIDE = frozenset("nav footer aside form dialog menu".split())
#: Words in a class, id or role that say the same; the second group only counts outside the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login comment comments "
    "disqus respond reply replies sidebar aside menu nav navbar navigation breadcrumb breadcrumbs pagination pager share "
    "sharing social related recommended recommendations widget toolbar search complementary contentinfo".split()
)
PAGE_NAMES = frozenset("header footer masthead banner topbar bottom copyright".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Below this share of stop words in its longer blocks, a page is in a language without a list here.
LISTED_SHARE = 0.2
#: Limits of the first pass: characters of a short and of a long block, share of stop words, share of text in links.
SHORT, LONG, STOP_SHARE, LINK_SHARE = 70, 140, 0.25, 0.33

#: A self-closed drawing or formula is empty: what follows it is text of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    rf"|<({UNSEEN})(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SIGNS = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))


@dataclass
class Block:
    text: str
    linked: int
    part: int  # number of the article that holds it, 0 outside of any
    aside: bool


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in order. Unclosed and stray tags are forgiven."""
    out: list[Block] = []
    pieces: list[str] = []
    # Open elements: name, whether they are aside, the names that say so, the article they belong to, whether they are links.
    around: list[tuple[str, bool, frozenset[str], int, bool]] = [("", False, frozenset(), 0, False)]
    named: list[frozenset[str]] = []  # of each block
    around_main: set[str] = set()
    linked = articles = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            out.append(Block(text, linked, around[-1][3], around[-1][1]))
            named.append(around[-1][2])
        pieces.clear()
        linked = 0

    def write(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            pieces.append(text)
            if around[-1][4]:
                linked += len(text.strip())

    for tag in _TOKEN.finditer(page):
        write(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or tag[6] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close()
        elif name == "br":
            pieces.append(" ")
        if tag[2] or tag[5]:
            if any(x[0] == name for x in reversed(around)):
                while around.pop()[0] != name:
                    pass
        elif name not in VOID and not (tag[4] or tag[7] or "").endswith("/"):
            _, aside, names, part, link = around[-1]
            if name == "main":
                around_main |= names
            if name in ("article", "main") and not part:
                articles += 1
                part = articles
            if name not in ("html", "body", "article", "main"):
                aside = aside or name in ASIDE or not part and name == "header"
                names = names | aside_names(tag[4] or tag[7] or "", ASIDE_NAMES if part else ASIDE_NAMES | PAGE_NAMES)
            around.append((name, aside, names, part, link or name == "a"))
    write(page[at:])
    close()
    # A name that only has such a word in it, as no-sidebar or widget-container, may also be that of the page's text.
    held = Counter()
    for block, names in zip(out, named):
        held.update({n: len(block.text) for n in names})
    half = sum(len(b.text) for b in out) / 2
    harmless = around_main | {n for n, size in held.items() if size > half and n not in ASIDE_NAMES | PAGE_NAMES}
    for block, names in zip(out, named):
        block.aside |= not names <= harmless
    return out


def aside_names(attributes: str, words: frozenset[str]) -> frozenset[str]:
    """The classes, ids and roles of an element that have one of the words in them."""
    found = (n for x in _NAMES.findall(attributes) for n in "".join(x).lower().split())
    return frozenset(n for n in found if not words.isdisjoint(re.split(r"[^a-z]+", n)))


def stop_share(text: str) -> float:
    words = [w.strip(_SIGNS).lower() for w in text.split()]
    return sum(w in STOP_WORDS for w in words) / len(words)


def first_label(block: Block, listed: bool = True) -> bool | None:
    """Whether a block belongs to the main text, as far as it tells by itself.

    In a language without a list of stop words (``listed`` is false) the length alone decides; a text
    with hardly any spaces is long with fewer characters.
    """
    if block.aside or block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < SHORT:
        return None
    if not listed:
        return True if len(block.text) >= (LONG if 15 * block.text.count(" ") > len(block.text) else SHORT) or block.part else None
    if stop_share(block.text) >= STOP_SHARE:
        return True if len(block.text) >= LONG or block.part else None
    return None


def has_list(found: list[Block]) -> bool:
    """Whether the longer blocks of a page have the stop words of a known language."""
    long = [b.text for b in found if not b.aside and len(b.text) >= SHORT and b.linked <= LINK_SHARE * len(b.text)]
    return not long or stop_share(" ".join(long)) >= LISTED_SHARE


def main_text(page: str) -> str:
    """The blocks of the main text, parted by an empty line; empty if there are none.

    Where a page marks an article, blocks outside of it count only if no block
    inside does. An open block without a decided neighbour belongs to the main text
    inside an article, and does not outside.
    """
    found = blocks(page)
    listed = has_list(found)
    first = [first_label(b, listed) for b in found]
    labels = list(first)
    for part in {b.part for b in found}:
        own = [k for k, b in enumerate(found) if b.part == part and not b.aside]
        decided = [k for k in own if labels[k] is not None]
        place = 0
        for k in [k for k in own if labels[k] is None]:
            while place < len(decided) and decided[place] < k:
                place += 1
            near = decided[max(place - 1, 0) : place + 1]
            # Of two neighbours as near, or with one of each kind inside an article, the main text wins.
            nearest = min((abs(x - k) for x in near), default=0)
            labels[k] = any(first[x] for x in near if part or abs(x - k) == nearest) if near else part > 0
    inside = any(x and b.part for x, b in zip(labels, found))
    return "\n\n".join(b.text for x, b in zip(labels, found) if x and (b.part or not inside))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", *more: str) -> DataFrame:
    """id and ``text`` of every page, from its whole HTML; a null page counts as empty.

    Columns named in ``more`` are kept. Rows are worked off one by one, so repeated
    ids change nothing.
    """
    kept = [pages[c] for c in more]
    types = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in more)

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [main_text(x.decode("utf-8", "replace")) for x in batch.column("data").to_pylist()]
        return {"id": batch.column("id"), "main_text": texts} | {c: batch.column(c) for c in more}

    schema = f"id {pages.schema[id_col].dataType.simpleString()}, main_text string" + (f", {types}" if more else "")
    found = map_batches(as_bytes(pages, id_col, html_col, *kept), lambda: work, schema)
    return found.withColumnsRenamed({"id": id_col, "main_text": "text"})
