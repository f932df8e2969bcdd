"""Parse HTML into an element tree and blocks of visible text, tolerating malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that delimit a block of text.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select "
    "style svg template textarea title video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_UNTERMINATED_TAG = re.compile(r"<[A-Za-z/!?].*", re.DOTALL)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element.

    ``names`` holds its class, id, role and itemprop. ``parent`` is its nearest block ancestor.
    """

    tag: str
    names: str = ""
    parent: "Element | None" = None
    is_hidden: bool = False
    in_link: bool = False


@dataclass(eq=False, slots=True)
class Block:
    """Text delimited by block tags or line breaks, with its link density."""

    element: Element
    text: str
    link_share: float


class Outline(HTMLParser):
    """Parses a page's ``title``, block ``elements`` (parents first) and ``blocks``, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.elements = [Element("body")]
        self.blocks = []
        self._open = self.elements[:1]
        self._depths = defaultdict(list)
        self._pieces, self._n_linked = [], 0
        *head, tail = _OVERLONG_CHAR_REF.sub(
            "\N{REPLACEMENT CHARACTER}", html
        ).rpartition(">")
        self.feed("".join(head) + _UNTERMINATED_TAG.sub("", tail))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _BLOCK_TAGS and self._holder().tag == "p":
            self._close(self._depth_of(["p"]))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._depth_of, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close(close_depth)
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if depth := self._depth_of([tag]):
            crosses_blocks = self._open[depth].parent is not self._holder()
            if (
                tag in _BLOCK_TAGS
                or tag in _IGNORED_TAGS
                or tag == "a"
                or not crosses_blocks
            ):
                self._close(depth)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.tag == "title" and not self._depth_of(["svg"]):
            self.title += data
        elif not current.is_hidden:
            self._pieces.append(data)
            self._n_linked += len("".join(data.split())) if current.in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start)

    def _enter(self, tag: str, attributes: dict) -> None:
        enclosing = self._open[-1]
        names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
        )
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
        )
        in_link = enclosing.in_link or (tag == "a" and "href" in attributes)
        element = Element(
            tag, names, self._holder(), enclosing.is_hidden or is_hidden, in_link
        )
        if tag in _BLOCK_TAGS:
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._depths[self._open.pop().tag].pop()

    def _depth_of(self, tags) -> int:
        """Return the stack depth of the innermost open element matching ``tags``, or 0 if none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _holder(self) -> Element:
        current = self._open[-1]
        return (
            current
            if current.tag in _BLOCK_TAGS or current.parent is None
            else current.parent
        )

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            link_density = self._n_linked / sum(map(len, words))
            self.blocks.append(Block(self._holder(), " ".join(words), link_density))
        self._pieces, self._n_linked = [], 0
