"""Parse HTML into a sequence of text blocks, each with the path of its ancestor elements.

The parser makes a single pass and tolerates real-world HTML: unclosed and unmatched tags, ``>`` inside
attributes, markup inside scripts, and truncated pages.
"""

import re
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Element categories based on the HTML standard: inline, void, and those without visible text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = (
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
# Maps elements with optional end tags to the start tags that close them. Any block element closes <p> or <head>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Landmarks: tags and class, id or role keywords that indicate main content or boilerplate.
CONTENT_TAGS = ("article", "main")
CONTENT_WORDS = ("article", "content", "entry", "main", "post", "story")
BOILERPLATE_TAGS = (
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
    "select",
)
BOILERPLATE_WORDS = tuple(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright foot footer header login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply search share side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)

# A path is a bitmask: the low two bits flag boilerplate and content, and the rest hold hashed tags and keywords.
FURNITURE, CONTENT = 1, 2
PATH_BITS = 64

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
        | (?P<raw>{"|".join(RAW_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)\s*+>|\Z)
        | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integers with thousands of digits. Truncating is safe: eight significant digits already exceed Unicode.
_LONG_NUMERIC_CHARREF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes with these prefixes, such as "has-sidebar", describe the page layout rather than the element itself.
_LAYOUT_NAME = re.compile(r"\b(?:has|no|with|without)[-_]\S*")


class Block(NamedTuple):
    """Text between two block boundaries, with its ``path`` bitmask and link density (``linked``).

    ``up`` and ``down`` count the DOM levels ascended and then descended since the previous block.
    """

    text: str
    path: int
    linked: float
    up: int
    down: int


def split_blocks(html: str) -> list[Block]:
    """Return non-empty text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _PageParser()
    parts = _MARKUP.split(html)
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add(text)
        if tag:
            parser.meet(tag.lower(), attributes, bool(slash))
    parser.add(parts[-1])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._tags = [""]
        self._paths = [0]
        self._open = {}
        self._texts = []
        self._linked = 0
        self._in_link = False
        self._up = self._down = 0

    def add(self, text: str) -> None:
        self._texts.append(
            unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", text)) if "&" in text else text
        )
        if self._in_link:
            self._linked += len(self._texts[-1].strip())

    def meet(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            self._texts.append(" ")
        elif is_end_tag and (self._open.get(tag) or tag == "p"):
            self.end_block()
            while self._open.get(tag) and self._leave() != tag:
                continue
        elif not is_end_tag and tag not in INLINE_TAGS and tag not in RAW_TAGS:
            self.end_block()
            self._enter(tag, attributes)

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                link_density = min(self._linked / len(text), 1.0)
                self.blocks.append(
                    Block(text, self._paths[-1], link_density, self._up, self._down)
                )
                self._up = self._down = 0
            self._texts, self._linked = [], 0

    def _enter(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            return
        while self._tags[-1] in ("p", "head") or tag in IMPLICITLY_CLOSED_BY.get(
            self._tags[-1], ()
        ):
            self._leave()
        self._tags.append(tag)
        self._paths.append(_extended(self._paths[-1], tag, attributes))
        self._open[tag] = self._open.get(tag, 0) + 1
        self._down += 1

    def _leave(self) -> str:
        tag = self._tags.pop()
        self._paths.pop()
        self._open[tag] -= 1
        self._in_link = False
        if self._down:
            self._down -= 1
        else:
            self._up += 1
        return tag


def _extended(path: int, tag: str, attributes: str) -> int:
    """Extend the parent's ``path`` bitmask with an element's tag and attributes."""
    # Skip <html> and <body>, whose class, id and role describe the whole page.
    if tag in ("html", "body"):
        return path
    words, is_hidden = [], False
    if attributes:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        names = _LAYOUT_NAME.sub(
            "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        )
        words = [word.lower() for word in _NAME_WORD.findall(names)]
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
    boilerplate_markers = {word for word in words if word in BOILERPLATE_WORDS} | {
        tag
    }.intersection(BOILERPLATE_TAGS)
    # A header inside the article holds its title, so it is not boilerplate.
    if (
        is_hidden
        or boilerplate_markers
        and not (boilerplate_markers == {"header"} and path & CONTENT)
    ):
        path |= FURNITURE
    elif tag == "main":
        path = path & ~FURNITURE | CONTENT
    elif tag in CONTENT_TAGS or any(word in CONTENT_WORDS for word in words):
        path |= CONTENT
    for name in (tag, *words):
        path |= 4 << crc32(name.encode()) % (PATH_BITS - 2)
    return path
