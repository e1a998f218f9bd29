"""Read the visible text blocks of an HTML page, however badly it is formed."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TITLED = HEADINGS | {"section"}
COMMENT_IDS = {"comments", "replies", "respond", "disqus_thread"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run on within a block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: Elements that an opening tag of the same group ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Page:
    """``blocks``: (open elements from the outside in, text); ``links``: targets of links in page order."""

    title: str = ""
    lang: str = ""
    links: list[str] = field(default_factory=list)
    blocks: list[tuple[tuple[str, ...], str]] = field(default_factory=list)


def attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(source)}


def style(name: str, source: str) -> str:
    """An element's name with its classes, id and role: what a site's pages have in common.

    Ids of headings and sections are left out: many tools make them from the
    heading's words, so they tell the topic. Only those of reader comments stay.
    """
    if not source.strip():
        return name
    have = attributes(source)
    if name in TITLED and have.get("id", "").lower() not in COMMENT_IDS:
        have.pop("id", None)
    return " ".join([name, *(w for k in ("class", "id", "role") for w in have.get(k, "").lower().split())])


def pieces(source: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, content): text, raw (content of a raw element), open or close."""
    at = 0
    while m := MARKUP.search(source, at):
        if m.start() > at:
            yield "text", "", source[at : m.start()]
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        if m[1] or m[4]:
            yield "close", name, ""
            continue
        yield "open", name, m[3] or m[6] or ""
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>]|\\Z)", re.I).search(source, at)
            stop = end.start() if end else len(source)
            yield "raw", name, source[at:stop]
            at = stop
    if at < len(source):
        yield "text", "", source[at:]


def read_page(source: str | None) -> Page:
    """The page's title, language, links and text blocks.

    A block ends where an element that isn't inline opens or closes. Character
    references are decoded, white space in a block becomes one space and its
    ends are trimmed; blocks without text are left out. Scripts, styles and
    other raw content are no text.
    """
    page, held, names, styles = Page(), [], [], []

    def finish() -> None:
        if text := " ".join(html.unescape("".join(held)).split()):
            page.blocks.append((tuple(styles), text))
        held.clear()

    for kind, name, content in pieces(source or ""):
        if kind == "text":
            held.append(content)
        elif kind == "raw":
            if name == "title" and not page.title:
                page.title = " ".join(html.unescape(content).split())
        elif name == "br":
            held.append(" ")
        elif name in INLINE:
            if name == "a" and kind == "open" and (target := attributes(content).get("href")):
                page.links.append(target)
        elif name in VOID or name in RAW:
            if name == "hr":
                finish()
        elif kind == "open":
            finish()
            if name == "html":
                page.lang = attributes(content).get("lang", "")
            if names and names[-1] == "p":
                names.pop(), styles.pop()
            while names and names[-1] in CLOSES.get(name, ()):
                names.pop(), styles.pop()
            names.append(name)
            styles.append(style(name, content))
        else:
            finish()
            if name in names:
                cut = len(names) - 1 - names[::-1].index(name)
                del names[cut:], styles[cut:]
    finish()
    return page
