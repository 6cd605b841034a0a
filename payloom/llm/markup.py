"""Parse HTML into a tree of block elements and their text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block of text.
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)

# Elements without an end tag, and elements whose content is excluded from the extracted text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)

# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(HEADINGS, tuple(sorted(HEADINGS))),
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate. A header inside
# an article is its headline, so it counts as content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies share sharing"
    " sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Classes such as "has-sidebar" or "tag-social" describe the content and do not mark boilerplate.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_DISCUSSION_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments|replies|responses)( \(\d+\))?:?|leave a (comment|reply)",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WHITE_SPACE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Node:
    """A block element. Counts cover only its own text and exclude child blocks."""

    tag: str
    parent: "Node | None" = None
    furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    inline_tags: int = 0
    links: int = 0


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body")]
        self.blocks: list[tuple[Node, str]] = []
        self._text: list[str] = []
        # Stack of open elements: (tag, own or enclosing block node, whether its text is skipped).
        self._open = [("", self.nodes[0], False)]
        self._depth: Counter[str] = Counter()

    def end_block(self) -> None:
        if self._text:
            text = _WHITE_SPACE.sub(" ", "".join(self._text)).strip(" ")
            self._text.clear()
            if text and not text.isspace():
                self.blocks.append((node := self._open[-1][1], text))
                if node.tag in HEADINGS - {"h1"} and node is node.parent.children[0]:
                    node.parent.furniture |= bool(_DISCUSSION_HEADING.fullmatch(text))

    def _is_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        words = {tag}
        if attributes and not (self._depth["pre"] or self._depth["code"]):
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            if tag not in HEADINGS:
                words.update(
                    word.lower()
                    for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
                )
        if "header" in words and not (self._depth["article"] or self._depth["main"]):
            return words.isdisjoint(("article", "entry", "post", "story"))
        return tag in _BOILERPLATE_TAGS or not words.isdisjoint(_BOILERPLATE_WORDS)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._open[-1][2]:
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in BLOCKS and not self._open[-1][2]:
            self.end_block()
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1][1].tag == implied_tag:
                    self.handle_endtag(implied_tag)

        attributes = dict(attrs)
        _, node, is_skipped = self._open[-1]
        is_skipped |= tag in _SKIPPED_TAGS or "hidden" in attributes
        is_skipped |= "style" in attributes and bool(
            _HIDDEN_STYLE.search(attributes["style"] or "")
        )
        is_boilerplate = self._is_furniture(tag, attributes)
        if tag in BLOCKS and not is_skipped:
            node = Node(tag, node, is_boilerplate)
            node.parent.children.append(node)
            self.nodes.append(node)
        elif not (is_skipped := is_skipped or is_boilerplate):
            node.inline_tags += 1
            node.links += tag == "a"
        self._open.append((tag, node, is_skipped))
        self._depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._depth[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._depth[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        _, node, is_skipped = self._open[-1]
        if not is_skipped:
            self._text.append(data)
            chars = len(data.strip())
            node.chars += chars
            if self._depth["a"]:
                node.link_chars += chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """Return a page's nodes (body first) and its (node, text) blocks, both in document order."""
    parser = _PageParser()
    # Truncate numeric character references: Python refuses to convert thousands of digits, and
    # eight digits already exceed the largest code point.
    parser.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.nodes, parser.blocks
