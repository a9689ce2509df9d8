"""Parse HTML, including malformed markup, into trees of blocks and text runs in linear time."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

_TAGS_BY_KIND = {
    "text": "",
    "inline": "",
    "paragraph": "p address figcaption",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr",
    "cell": "td th",
    "quote": "blockquote pre",
    "box": "div section article main aside nav header footer form fieldset legend figure details dialog center hgroup",
}
NODE_KINDS = tuple(_TAGS_BY_KIND)
TEXT = NODE_KINDS.index("text")
_INLINE = NODE_KINDS.index("inline")

# Tag names, and words in class, id, role and itemprop values, that hint at an element's purpose.
HINT_WORDS = {
    "article": "article main",
    "content": "content entry post story text body prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "header": "header masthead topbar logo branding",
    "footer": "footer foot copyright legal colophon contentinfo imprint",
    "sidebar": "aside sidebar side widget related popular recommended trending complementary rail teaser",
    "notice": "cookie cookies consent notice alert popup modal dialog gdpr disclaimer paywall overlay",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner",
    "form": "form label newsletter subscribe signup login search",
    "comments": "comment comments reply replies respond responses discussion feedback",
    "social": "share sharing social tags byline meta",
}
HINTS = tuple(HINT_WORDS)

_KIND_BY_TAG = {
    tag: kind
    for kind, tags in enumerate(_TAGS_BY_KIND.values())
    for tag in tags.split()
}
_HINT_MASK_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}
# Void elements and the elements present on every page (html, head, body) need no node.
_NON_NODE_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset(["button", "input", "select", "textarea"])
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "noframes",
        "iframe",
    )
}
# Maps a start tag to the open elements it implicitly closes. Closing stops at the first element not listed.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# int() rejects strings with thousands of digits. Eight digits are already beyond the Unicode range.
_OVERLONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """An element or a text run. Runs with the same ``block`` belong to the same line of the page.

    ``look`` is a signature id shared by elements with identical start tags. It is odd if the tag has a class attribute.
    """

    parent: int
    depth: int
    kind: int
    hints: int = 0
    look: int = 0
    block: int = -1
    characters: int = 0
    linked: int = 0


class DomForest:
    """The DOM trees of several pages. ``nodes`` is in document order, so each subtree is a contiguous slice."""

    def __init__(self, pages: Iterable[str]):
        self.nodes: list[Node] = []
        self.roots: list[int] = []
        self.texts: dict[int, str] = {}
        self.subtree_ends: dict[int, int] = {}
        self.inline_parents: list[int] = []
        self.control_parents: list[int] = []
        self._described: dict[tuple[str, str], tuple[int, int, bool]] = {}
        self._block = 0
        for page in pages:
            self._read(page.removeprefix("\ufeff"))

    def _read(self, page: str) -> None:
        self._path: list[tuple[str, int, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link, self._after_break = 0, False, False
        self.roots.append(len(self.nodes))
        self._push("", NODE_KINDS.index("box"), 0, 0, False)
        position = 0
        while position < len(page):
            markup = _MARKUP_PATTERN.search(page, position)
            if text := page[position : markup.start() if markup else None]:
                self._add_text(
                    unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            if not markup:
                break
            position, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            elif tag:
                self._start(tag, attributes)
        self._close("")

    def _add_text(self, text: str) -> None:
        is_blank = text.isspace()
        if not self._path[-1][2] and (
            self._pieces or not is_blank or self.nodes[-1].block == self._block
        ):
            self._pieces.append(text)
            self._linked += len(text.strip()) * self._in_link
            self._after_break &= is_blank

    def _start(self, tag: str, attributes: str) -> None:
        kind = _KIND_BY_TAG.get(tag, _INLINE)
        if kind != _INLINE or tag == "hr":
            self._close("p")
            while self._path[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._path[-1][0])
            self._end_block()
        elif tag == "br":
            # A single <br> is whitespace; two in a row are a paragraph break.
            self._end_block() if self._after_break else self._add_text(" ")
            self._after_break = True
        else:
            (
                self.control_parents
                if tag in _FORM_CONTROL_TAGS
                else self.inline_parents
            ).append(self._path[-1][1])
            self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag not in _NON_NODE_TAGS and not attributes.endswith("/"):
            hints, signature, is_hidden = self._describe(tag, attributes)
            if kind != _INLINE or hints or is_hidden or self._open_counts[tag]:
                self._push(tag, kind, hints, signature, is_hidden)

    def _end(self, tag: str) -> None:
        self._close(tag)
        if tag in _KIND_BY_TAG:
            self._end_block()
        self._in_link &= tag != "a" and tag not in _KIND_BY_TAG

    def _describe(self, tag: str, attributes: str) -> tuple[int, int, bool]:
        """Return a start tag's hint bitmask, its signature id (``Node.look``), and whether the element is hidden."""
        if (tag, attributes) not in self._described:
            attrs = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            hint_text = " ".join(
                attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            hints = sum(
                {
                    _HINT_MASK_BY_WORD.get(word.lower(), 0)
                    for word in _NAME_PART_PATTERN.findall(f"{tag} {hint_text}")
                }
            )
            is_hidden = (
                tag in _NON_CONTENT_TAGS
                or "hidden" in attrs
                or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
            )
            self._described[tag, attributes] = (
                hints,
                2 * len(self._described) + 2 + ("class" in attrs),
                is_hidden,
            )
        return self._described[tag, attributes]

    def _push(
        self, tag: str, kind: int, hints: int, signature: int, is_hidden: bool
    ) -> None:
        self._end_run()
        _, parent, is_parent_hidden = (
            self._path[-1] if self._path else ("", len(self.nodes), False)
        )
        self._path.append((tag, len(self.nodes), is_hidden or is_parent_hidden))
        self._open_counts[tag] += 1
        self.nodes.append(Node(parent, len(self._path) - 1, kind, hints, signature))

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        target_count = self._open_counts[tag] - 1
        while self._open_counts[tag] > target_count >= 0:
            self._end_run()
            closed_tag, node, _ = self._path.pop()
            self._open_counts[closed_tag] -= 1
            self.subtree_ends[node] = len(self.nodes)
            self._block += self.nodes[node].kind != _INLINE

    def _end_block(self) -> None:
        self._end_run()
        self._block += 1

    def _end_run(self) -> None:
        if self._pieces:
            text = self.texts[len(self.nodes)] = "".join(self._pieces)
            n_chars = len(" ".join(text.split()))
            parent = self._path[-1][1]
            n_link_chars = min(self._linked, n_chars)
            self.nodes.append(
                Node(
                    parent,
                    len(self._path),
                    TEXT,
                    block=self._block,
                    characters=n_chars,
                    linked=n_link_chars,
                )
            )
            self._pieces, self._linked = [], 0
