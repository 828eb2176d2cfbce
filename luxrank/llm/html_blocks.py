"""Text blocks of an HTML page, each with what its markup says about it."""

from __future__ import annotations

import re
from html import unescape

# What a block is by its markup: part of the article, page furniture, or open.
ARTICLE, FURNITURE, OPEN = 0, 1, 2

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")

# Elements whose content is never text of the page.
_RAW = frozenset("script style textarea title noscript template iframe object svg math select".split())
# Elements inside a paragraph; all others begin and end blocks.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE_TAGS = frozenset("nav footer aside form menu dialog button head".split())
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# Words of class and id names that mark page furniture, alone or with words of layout beside them.
_FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer form login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promoted related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area banner bar block body bottom box container content group inner item items left links list main outer page panel "
    "right section site top wrap wrapper".split()
)


def _names_furniture(name: str, in_article: bool) -> bool:
    """Whether a whole class or id name speaks of furniture: ``ad-banner`` does, ``ad-free`` does not."""
    words = {w.lower() for w in _WORD.findall(name)} - _LAYOUT_WORDS
    return bool(words) and words <= (_FURNITURE_WORDS if in_article else _FURNITURE_WORDS | {"header"})


def _role(tag: str, attributes: str, in_article: bool) -> int:
    """What an element's tag and attributes say about its content."""
    if tag in _FURNITURE_TAGS or (tag == "header" and not in_article):
        return FURNITURE
    article = tag in ("article", "main")
    if attributes:
        for name, *values in _ATTRIBUTE.findall(attributes):
            value, name = "".join(values), name.lower()
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return FURNITURE
            if name == "role" and value.lower() in _FURNITURE_ROLES:
                return FURNITURE
            if (name == "role" and value.lower() in ("main", "article")) or value == "articleBody":
                article = True
            elif name in ("class", "id") and not article and tag not in _INLINE and tag not in ("html", "body"):
                if any(_names_furniture(own, in_article) for own in value.split()):
                    return FURNITURE
    return ARTICLE if article else OPEN


def page_blocks(html: str) -> list[tuple[str, int]]:
    """The page's text blocks in order, with white space as single spaces, and their kinds.

    An element that is never closed ends with the page.
    """
    blocks: list[tuple[str, int]] = []
    pieces: list[str] = []
    # Open articles and furniture: tag, equal tags open inside, and the kind outside.
    regions: list[list] = []
    kind, at = OPEN, 0

    def close_block() -> None:
        text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
        if text:
            blocks.append((text, kind))
        pieces.clear()

    while match := _TOKEN.search(html, at):
        pieces.append(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag, ending = match[2].lower(), bool(match[1])
        if tag in _RAW:
            if not ending:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag == "br":
            pieces.append(" ")
        elif tag not in _INLINE:
            close_block()
        if tag in _VOID:
            continue
        region = next((r for r in reversed(regions) if r[0] == tag), None)
        if ending:
            if region and region[1]:
                region[1] -= 1
            elif region:
                close_block()
                kind = region[2]
                del regions[regions.index(region) :]
            continue
        role = OPEN if kind == FURNITURE else _role(tag, match[3], kind == ARTICLE)
        if role not in (OPEN, kind):
            close_block()
            regions.append([tag, 0, kind])
            kind = role
        elif region:
            region[1] += 1
    pieces.append(html[at:])
    close_block()
    return blocks
