"""Parse HTML, including malformed HTML, into a well-nested stream of block tags and text.

The stream without its text is the page layout, e.g. `<nav><li>#</>+</><p>#</>+`, where `#` is a
text slot, `</>` closes an element, and `+` marks a run of paragraphs or items with the same layout.
Inline tags are stripped, keeping their text. Scripts, styles, comments and hidden elements are
dropped.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Keywords in an element's class, id or role that identify adverts and other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement sponsored".split()
)
BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """sponsor promo banner nav navbar navigation menu breadcrumb breadcrumbs pagination pager
    toolbar masthead footer contentinfo sidebar aside complementary widget related recommended share
    sharing social cookie cookies consent notice alert popup modal dialog newsletter subscribe
    signup login search comment comments reply replies""".split()
)

_BREAK_TAGS = frozenset("br hr html head body".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_REPEATABLE_TAGS = frozenset("p li tr".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

_TOKEN_PATTERN = re.compile(
    r"""([^<]+|<(?![a-z/!?]))
    | <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\2(?=[\s/>])[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes like 'has-ads', or 'tag-social' on an article, describe related content, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:has|with|without)[-_][\w-]+")
_TAXONOMY_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:category|tag)-[\w-]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass
class Page:
    """A page layout and its text blocks, with each block's slot index and link text length."""

    layout: str = ""
    blocks: list[str] = field(default_factory=list)
    slots: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


def parse_page(html: str | None) -> Page:
    """Parse HTML into a layout and text blocks, decoding entities and collapsing whitespace."""
    parser = _PageParser()
    for text, _, slash, tag, attributes in _TOKEN_PATTERN.findall(html or ""):
        if text:
            parser.text(text)
        elif slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    return parser.finish()


def _describe(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in HEADINGS:
        # A heading's id is a slug of its text and does not indicate its role.
        values.pop("id", None)
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", _TAXONOMY_CLASS_PATTERN.sub("", names) if tag == "article" else names
    )
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return sorted({word.lower() for word in _NAME_WORD_PATTERN.findall(names)}), hidden


@dataclass(slots=True)
class _Element:
    """An open element on the parser stack. Unlabelled elements are omitted from the layout."""

    tag: str
    label: str
    unread: bool
    children: list[str]
    first_block: int
    first_slot: int


class _PageParser:
    def __init__(self) -> None:
        self._page = Page()
        self._open = [_Element("", "", False, [], 0, 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._link_depth = 0
        self._next_slot = 0

    def text(self, text: str) -> None:
        if not self._open[-1].unread:
            if "&" in text:
                text = unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
            self._pieces.append(text)
            if self._link_depth:
                self._linked += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS and not self._open[-1].unread:
            self._end_block()
        if tag in _BREAK_TAGS or tag in _VOID_TAGS:
            return
        keywords, hidden = _describe(tag, attributes) if attributes else ((), False)
        layout_tag = tag
        if "-" in tag and BOILERPLATE_WORDS.intersection(tag.split("-")):
            # Treat a custom element like `cookie-notice` as a div, with keywords from its tag name.
            layout_tag = "div"
            keywords = sorted({*keywords, *_NAME_WORD_PATTERN.findall(tag)})
        if layout_tag in BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self._open[-1].tag == "p" or self._open[-1].tag in tags_to_close:
                self._close()
            unread = hidden or self._open[-1].unread
            if not unread:
                self._end_block()
            self._push(tag, "" if unread else ".".join([layout_tag, *keywords]), unread)
        elif (
            self._open[-1].unread
            or hidden
            or tag in _SKIPPED_TAGS
            or _ADVERT_WORDS.intersection(keywords)
        ):
            if not attributes.endswith("/"):
                self._push(tag, "", unread=True)
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag == "p" or tag in _BREAK_TAGS:
            self._end_block()

    def finish(self) -> Page:
        while len(self._open) > 1:
            self._close()
        self._end_block()
        self._page.layout = "".join(self._open[0].children)
        return self._page

    def _push(self, tag: str, label: str, unread: bool) -> None:
        children = [] if label else self._open[-1].children
        first_block = len(self._page.blocks)
        self._open.append(
            _Element(tag, label, unread, children, first_block, self._next_slot)
        )
        self._open_tags[tag] += 1

    def _close(self) -> str:
        if not self._open[-1].unread:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        if element.label and (element.children or element.tag in ("article", "main")):
            layout = f"<{element.label}>{''.join(element.children)}</>"
            self._add(
                layout,
                element.tag in _REPEATABLE_TAGS,
                element.first_block,
                element.first_slot,
            )
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if block := " ".join("".join(self._pieces).split()):
            self._page.blocks.append(block)
            self._page.slots.append(self._next_slot)
            self._page.linked.append(min(self._linked, len(block)))
            self._next_slot += 1
            self._add("#", True, len(self._page.blocks) - 1, self._next_slot - 1)
        self._pieces, self._linked = [], 0

    def _add(
        self, layout: str, repeatable: bool, first_block: int, first_slot: int
    ) -> None:
        """Append a child to the current element. Consecutive repeats are merged and share slots."""
        siblings = self._open[-1].children
        slots = self._page.slots
        if not (repeatable and siblings and siblings[-1].removesuffix("+") == layout):
            siblings.append(layout)
            return
        siblings[-1] = f"{layout}+"
        num_child_slots, self._next_slot = self._next_slot - first_slot, first_slot
        slots[first_block:] = [slot - num_child_slots for slot in slots[first_block:]]
