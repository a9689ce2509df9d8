"""Brute-force reference implementations of operators not expressible in SQL. They share no logic with the library."""

import csv
import io
import math
import re
import statistics
import zipfile
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from random import Random
from xml.dom import minidom

from paytide.functions.fraud import FRAUD_KEYWORDS


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def find_all(self, tag: str, css_class: str | None = None) -> list["Node"]:
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                classes = (child.attributes.get("class") or "").split()
                matches += (
                    [child]
                    if child.tag == tag and css_class in [None, *classes]
                    else []
                )
                matches += child.find_all(tag, css_class)
        return matches

    def text(self) -> str:
        return "".join(
            child.text() if isinstance(child, Node) else child.strip()
            for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("", {})]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self.path[-1].children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        for depth in reversed(range(len(self.path))):
            if self.path[depth].tag == tag:
                del self.path[depth:]
                return

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def find_page_cards(html: str | None, source: str) -> list[Node]:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    page = builder.path[0]
    return (
        page.find_all("div", "post-content")
        or page.find_all("article")
        or page.find_all("div", f"{source}-card")
    )


def extract_page_articles(
    html: str | None, source: str
) -> Iterator[tuple[int, str, str, str]]:
    for card_no, card in enumerate(find_page_cards(html, source), 1):
        titles = (
            card.find_all("h2") + card.find_all("h3") + card.find_all("a", "post-title")
        )
        links = [
            link.attributes["href"] or ""
            for link in card.find_all("a")
            if "href" in link.attributes
        ]
        dates = [
            node.text()
            for node in card.find_all("time") + card.find_all("span", "date")
        ]
        if titles:
            yield card_no, titles[0].text(), [*links, ""][0], [*dates, "unknown"][0]


def fraud_type(headline: str) -> str:
    matches = [
        name
        for name, keywords in FRAUD_KEYWORDS.items()
        if re.search("|".join(keywords), headline.lower())
    ]
    return [*matches, "not_fraud"][0]


def read_workbook_rows(content: bytes | None) -> list[tuple]:
    """Return the sheet index, sheet name, active flag, row number, cells and error for each workbook row."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return [(None, None, None, None, None, "unreadable")]
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            child.data
            for node in element.getElementsByTagName(tag)
            for child in node.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target")
        for rel in relationships
    }
    active_index = int(
        find_elements("xl/workbook.xml", "workbookView")[0].getAttribute("activeTab")
        or 0
    )
    rows = []
    for index, sheet in enumerate(find_elements("xl/workbook.xml", "sheet")):
        for row in find_elements(parts[sheet.getAttribute("r:id")], "row"):
            cells = {}
            for cell in row.getElementsByTagName("c"):
                if value := get_text(cell, "v") or get_text(cell, "t"):
                    is_shared = cell.getAttribute("t") == "s"
                    cells[ord(cell.getAttribute("r")[0]) - ord("A")] = (
                        shared_strings[int(value)] if is_shared else value
                    )
            if cells:
                row_no = int(row.getAttribute("r"))
                cell_values = [cells.get(i) for i in range(max(cells) + 1)]
                rows.append(
                    (
                        index,
                        sheet.getAttribute("name"),
                        index == active_index,
                        row_no,
                        cell_values,
                        None,
                    )
                )
    return rows


def parse_csv_rows(content: str | None) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO((content or "").lstrip("\ufeff"), newline=""))
        if row
    ]


def monthly_csv_records(content: str | None) -> Iterator[tuple]:
    def parse_amount(text: str) -> Decimal:
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)

    for fields in parse_csv_rows(content)[1:]:
        try:
            parsers = zip(
                (int, date.fromisoformat, int, parse_amount, parse_amount),
                fields,
                strict=True,
            )
            market, report_month, *figures = (
                None if text in ("", "NaN") else parse(text) for parse, text in parsers
            )
        except (ValueError, ArithmeticError):
            continue
        in_range = all(
            abs(figure or 0) < limit
            for figure, limit in zip(figures, (2**31, 10**10, 10**13))
        )
        if market is not None and report_month and in_range:
            yield market, report_month, *figures


def news_csv_records(content: str | None) -> Iterator[tuple]:
    header, *records = parse_csv_rows(content) or [[]]
    for fields in records:
        row = defaultdict(
            lambda: None, {name: text for name, text in zip(header, fields) if text}
        )
        if len(fields) == len(header) and row["headline"]:
            is_iso_timestamp = re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?", row["scraped_at"] or ""
            )
            scraped_at = (
                datetime.fromisoformat(row["scraped_at"]) if is_iso_timestamp else None
            )
            fraud_label = row["fraud_type"] or "not_fraud"
            yield row["headline"], row["date"], row["url"], fraud_label, row[
                "source"
            ], scraped_at


def average_path_length(size: int) -> float:
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def forest_scores(
    points: Sequence[Sequence[float]], seed: int = 0, num_trees: int = 100
) -> list[float]:
    """Return anomaly scores from a standard recursive isolation forest."""
    rng = Random(seed)
    sample_size = min(256, len(points))
    path_lengths = [0.0] * len(points)

    def split(sample: list, point_indices: list[int], depth: int) -> None:
        varying_features = [
            i for i, values in enumerate(zip(*sample)) if min(values) < max(values)
        ]
        if not varying_features or depth == math.ceil(math.log2(sample_size)):
            for i in point_indices:
                path_lengths[i] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        threshold = rng.uniform(
            min(point[feature] for point in sample),
            max(point[feature] for point in sample),
        )
        for is_left in (True, False):
            child_indices = [
                i for i in point_indices if (points[i][feature] <= threshold) == is_left
            ]
            split(
                [point for point in sample if (point[feature] <= threshold) == is_left],
                child_indices,
                depth + 1,
            )

    for _ in range(num_trees):
        split(rng.sample(points, sample_size), list(range(len(points))), 0)
    return [
        -(2 ** (-length / num_trees / average_path_length(sample_size)))
        for length in path_lengths
    ]


def mean_path_lengths(nodes: Sequence, rows: Sequence) -> list[float]:
    """Return each row's mean path length over all trees in a node table."""
    nodes_by_key = {(node.tree_no, node.node_no): node.asDict() for node in nodes}

    def get_path_length(tree: int, row) -> float:
        node = nodes_by_key[tree, 1]
        while node["feature"]:
            node = nodes_by_key[
                tree, 2 * node["node_no"] + (row[node["feature"]] > node["split_value"])
            ]
        return node["depth"] + average_path_length(node["row_count"])

    trees = {tree for tree, _ in nodes_by_key}
    return [
        statistics.fmean(get_path_length(tree, row) for tree in trees) for row in rows
    ]


def zscore_trim(values: Sequence[float]) -> list[tuple]:
    """For each value, return the iteration that removed it (or None) and the final mean, stddev and z-score."""
    removed_at: list[int | None] = [None] * len(values)
    for iteration in range(1, len(values) + 1):
        inliers = [value for value, removed in zip(values, removed_at) if not removed]
        mean, stddev = statistics.mean(inliers), (
            statistics.stdev(inliers) if len(inliers) > 1 else None
        )
        outlier_mask = [
            not removed and abs(value - mean) > (3 + 1e-9) * (stddev or 0)
            for value, removed in zip(values, removed_at)
        ]
        if not any(outlier_mask):
            break
        removed_at = [
            iteration if is_outlier else removed
            for is_outlier, removed in zip(outlier_mask, removed_at)
        ]
    return [
        (removed, mean, stddev, (value - mean) / stddev if stddev else None)
        for value, removed in zip(values, removed_at)
    ]


def median_polish(
    values: Sequence[float], years: Sequence, seasons: Sequence
) -> list[tuple]:
    """Return the year effect, season effect and residual for each value."""
    residuals = list(values)
    effects = ([0.0] * len(values), [0.0] * len(values))
    for _ in range(10):
        for labels, effect in zip((years, seasons), effects):
            for label in set(labels):
                group_indices = [
                    i for i, row_label in enumerate(labels) if row_label == label
                ]
                median = statistics.median(residuals[i] for i in group_indices)
                for i in group_indices:
                    residuals[i] -= median
                    effect[i] += median
    return list(zip(*effects, residuals))
