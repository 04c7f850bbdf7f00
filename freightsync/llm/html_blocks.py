"""Cut web pages into blocks of text, each with the tags around it."""

from __future__ import annotations

import re
from html import unescape

#: Comments, elements whose content is no text, and tags; quoted attributes may hold `>`.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"""|<[/!?a-z](?:[^<>"']|"[^"<]*"|'[^'<]*')*>|<[/!?a-z][^>]*>""",
    re.S | re.I,
)
UNFINISHED = re.compile("<[/!?a-z]", re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that run on within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: What an opening tag ends when its end tag was left out.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}
ENDS |= {tag: {"p"} for tag in "article aside div footer form h1 h2 h3 h4 h5 h6 header main nav ol section table ul".split()}


def words_of(tag: str) -> tuple[str, ...]:
    """The element's name and the words of its class, id and role, marked as such."""
    name = re.match(r"<\s*([\w:-]+)", tag)
    found = [next(filter(None, a), "") for a in ATTRIBUTE.findall(tag)]
    return (name[1].lower() if name else "", *("." + w for w in re.findall(r"[a-z]+", " ".join(found).lower())))


def blocks_of(html: str) -> list[tuple[tuple[str, ...], str, float]]:
    """The page's blocks in order: path words, text with single spaces, and the share of it in links.

    Text outside any element has an empty path.  Elements that are never closed
    reach to the end of what surrounds them.  A tag that the page breaks off is dropped.
    """
    if UNFINISHED.search(html, html.rfind(">") + 1):
        html += ">"  # so that the pattern need not look for the end again at every further tag
    out: list[tuple[tuple[str, ...], str, float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = links = at = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                path = tuple(word for _, words in stack for word in words)
                out.append((path, text, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    for markup in MARKUP.finditer(html):
        if markup.start() > at:
            parts.append(html[at : markup.start()])
            linked += links * (markup.start() - at)
        at = markup.end()
        tag = markup[0]
        if markup[1] or tag[1] in "!?":
            continue
        if tag[1] == "/":
            name = tag[2:-1].strip().lower()
            if name == "a":
                links = 0
            if name in INLINE:
                continue
            close()
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        words = words_of(tag)
        name = words[0]
        if name == "a":
            links = 1
        if name in INLINE:
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        while stack and stack[-1][0] in ENDS.get(name, ()):
            stack.pop()
        if name not in VOID and not tag.endswith("/>"):
            stack.append((name, words))
    if at < len(html):
        parts.append(html[at:])
    close()
    return out
