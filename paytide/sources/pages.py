"""Extract article cards from the stored HTML listing pages of news sites."""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, make_valid_utf8, when
from pyspark.sql.types import StructType

from paytide.functions.parsing import WHITE_SPACE

FETCH_FAILED = "fetch_failed"
NO_CARDS = "no_cards"


@dataclass(frozen=True)
class Layout:
    """A site's ``tag`` or ``tag.class`` selectors for cards, titles and dates, each in priority order.

    ``{source}`` is a placeholder for the name of the page's news outlet.
    """

    cards: Sequence[str] = ("div.post-content", "article", "div.{source}-card")
    titles: Sequence[str] = ("h2", "h3", "a.post-title")
    dates: Sequence[str] = ("time", "span.date")


def parse_pages(
    pages: DataFrame, passthrough_columns: Sequence[str], layout: Layout = Layout()
) -> DataFrame:
    """Return one row per page with the passthrough columns, its ``articles`` and its ``problem``, if any.

    ``problem`` is ``fetch_failed`` or ``no_cards``. Pages are parsed without a shuffle, and the
    HTML of failed fetches is never sent to Python workers.
    """
    is_fetched = coalesce(col("http_status") < 400, lit(False))
    passthrough_schema = pages.select(
        *passthrough_columns, is_fetched.alias("_fetched")
    ).schema
    parsed_schema = StructType.fromDDL(
        "_cards int, articles array<struct<card_no int, headline string, url string, date_text string>>"
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string_type = pa.string()
        article_type = pa.struct(
            {
                "card_no": pa.int32(),
                "headline": string_type,
                "url": string_type,
                "date_text": string_type,
            }
        )
        for batch in batches:
            results = [
                _Page(html.as_py() or "", source).articles(layout)
                for html, source in zip(batch["_html"], batch["_source"].to_pylist())
            ]
            yield (
                batch.drop_columns(["_source", "_html"])
                .append_column(
                    "_cards",
                    pa.array([card_count for card_count, _ in results], pa.int32()),
                )
                .append_column(
                    "articles",
                    pa.array(
                        [articles for _, articles in results], pa.list_(article_type)
                    ),
                )
            )

    parsed_df = pages.select(
        *passthrough_columns,
        is_fetched.alias("_fetched"),
        col("source").alias("_source"),
        when(is_fetched, make_valid_utf8("html")).alias("_html"),
    ).mapInArrow(parse_batches, StructType([*passthrough_schema, *parsed_schema]))
    problem = when(~col("_fetched"), FETCH_FAILED).when(col("_cards") == 0, NO_CARDS)
    return parsed_df.select(*passthrough_columns, problem.alias("problem"), "articles")


def extract_articles(pages: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Return ``page_id``, ``card_no``, ``headline``, ``url`` and ``date_text`` for each card that has a title."""
    return parse_pages(pages, ["page_id"], layout).select("page_id", inline("articles"))


# Tokenizing in a single regex pass is about four times as fast as the standard library's HTML parser.
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)                                        # a comment
       | <(script|style)(?![^\s/>]){_TAG_BODY_PATTERN}                      # a script or style that closes itself,
         (?:(?<=[\s"']/)>|(?<=<script/)>|(?<=<style/)>
         | >.*?(?:</\1\s*>|\Z))                                   # or else with its body
       | <(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>                        # a tag: closing mark, name, attributes
       | <[a-z].*                                                 # a tag that the page's end cuts off
       | <[!?/][^>]*+>?                                           # a declaration
       | (.[^<]*+(?:<(?![a-z!?/])[^<]*+)*+)                       # text""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING_SUFFIXES = (" /", '"/', "'/")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass(slots=True)
class _Element:
    """An HTML element whose content is the page's tokens between ``start`` and ``end``, both exclusive."""

    tag: str
    attributes: str
    start: int
    end: int

    def attribute(self, attribute_name: str) -> str | None:
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(self.attributes):
            if name.lower() == attribute_name:
                return _decode_entities("".join(value_groups))
        return None


class _Page:
    """A page's elements indexed by tag, in document order. Markup in comments, scripts and styles is ignored."""

    def __init__(self, html: str, source: str):
        self.source = source
        self.tokens = _TOKEN_PATTERN.findall(html)
        self.elements: dict[str, list[_Element]] = defaultdict(list)
        open_elements: list[_Element] = []
        open_count: dict[str, int] = defaultdict(int)
        for position, (_, closing_slash, tag, attributes, _) in enumerate(self.tokens):
            tag = tag.lower()
            if closing_slash:
                # A closing tag also closes any unclosed descendants; an unmatched closing tag is ignored.
                while open_count[tag]:
                    element = open_elements.pop()
                    element.end = position
                    open_count[element.tag] -= 1
                    if element.tag == tag:
                        break
            elif tag:
                element = _Element(tag, attributes, position, len(self.tokens))
                self.elements[tag].append(element)
                if (
                    tag in _VOID_TAGS
                    or attributes == "/"
                    or attributes.endswith(_SELF_CLOSING_SUFFIXES)
                ):
                    element.end = position
                else:
                    open_elements.append(element)
                    open_count[tag] += 1

    def articles(self, layout: Layout) -> tuple[int, list[tuple[int, str, str, str]]]:
        """Return the card count and a (card_no, headline, url, date_text) tuple for each card that has a title."""
        cards = next(filter(None, map(self._select, layout.cards)), [])
        titles = list(map(self._select, layout.titles))
        dates = list(map(self._select, layout.dates))
        hrefs = {link.start: link.attribute("href") for link in self.elements["a"]}
        links = [[link for link in self.elements["a"] if hrefs[link.start] is not None]]
        articles = []
        for card_no, card in enumerate(cards, start=1):
            if title := _find_first_descendant(card, titles):
                link, date = _find_first_descendant(
                    card, links
                ), _find_first_descendant(card, dates)
                url = hrefs[link.start] if link else ""
                date_text = self._text(date) if date else "unknown"
                articles.append((card_no, self._text(title), url, date_text))
        return len(cards), articles

    def _select(self, selector: str) -> list[_Element]:
        tag, _, class_name = selector.partition(".")
        class_name = class_name.replace("{source}", self.source)
        return [
            element
            for element in self.elements[tag]
            if not class_name
            or class_name in (element.attribute("class") or "").split()
        ]

    def _text(self, element: _Element) -> str:
        texts = (token[-1] for token in self.tokens[element.start : element.end])
        return "".join(
            _decode_entities(text).strip(WHITE_SPACE) for text in texts if text
        )


def _find_first_descendant(
    card: _Element, matches_by_selector: list[list[_Element]]
) -> _Element | None:
    """Return the card's first descendant for the highest-priority selector that matches inside it, or None."""
    for elements in matches_by_selector:
        next_index = bisect_right(elements, card.start, key=attrgetter("start"))
        if next_index < len(elements) and elements[next_index].start < card.end:
            return elements[next_index]
    return None


def _decode_entities(text: str) -> str:
    """Decode HTML entities, returning the text unchanged if a numeric entity is too long for Python to parse."""
    try:
        return unescape(text)
    except ValueError:
        return text
