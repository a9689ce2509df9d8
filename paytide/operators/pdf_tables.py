"""Table detection from the words and ruling lines (rules) of PDF pages.

The primary extractor detects grids of ruled cells. Reports without a usable grid fall back to
column-aligned text. All work is grouped by page, so task memory is bounded by page size.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict, namedtuple
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice, product
from math import isnan
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from paytide.operators.report_tables import FALLBACK, PRIMARY
from paytide.session import stage

# Rules within this many points of each other are treated as collinear or touching.
SNAP_TOLERANCE_POINTS = 3
# A horizontal gap wider than this multiple of the font size starts a new cell in a text line.
CELL_GAP = 2

_PAGE_KEY = ["source_file", "page_number"]
_TABLES_TYPE = pa.list_(
    pa.struct(
        {"table_index": pa.int32(), "table_rows": pa.list_(pa.list_(pa.string()))}
    )
)
_EPSILON = 1e-6

_Rule = namedtuple("_Rule", "at begin end")
_Box = namedtuple("_Box", "top left bottom right")
# ``y`` is the word's baseline. The word is assigned to the cells containing the point (``x``, ``height``).
_Word = namedtuple("_Word", "y x text height")
_AT, _Y, _X, _HEIGHT = map(attrgetter, ["at", "y", "x", "height"])


def find_tables(pages: DataFrame) -> DataFrame:
    """Extract tables from the output of ``read_pdf_pages``, using the schema of the ``report_tables`` feed."""
    extracted = stage(extract_ruled_tables(pages, with_other_pages=True))
    ruled_tables = extracted.where("table_index IS NOT NULL").drop("words")
    other_pages = extracted.where("table_index IS NULL")
    return ruled_tables.union(
        extract_aligned_tables(
            other_pages.join(
                ruled_tables.select("source_file").distinct(),
                "source_file",
                "left_anti",
            )
        )
    )


def table_audit(pages: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the files with a ``problem``: ``damaged``, which takes precedence, or ``no_tables``."""
    combined = pages.select("source_file", "damaged").unionByName(
        tables.select("source_file", "extractor"), True
    )
    problem = when(bool_or("damaged"), "damaged").when(
        count("extractor") == 0, "no_tables"
    )
    return combined.groupBy("source_file").agg(problem.alias("problem")).dropna()


def extract_ruled_tables(pages: DataFrame, with_other_pages: bool = False) -> DataFrame:
    """Extract grids of two or more adjacent cells, indexed within each page by top edge, then left edge.

    Single-row grids take an index but are dropped. A merged cell fills its top-left position; the rest are null.
    ``with_other_pages`` adds a row for each page without a table, with its ``words`` and a null ``table_index``.
    """
    unique_pages = _merge_duplicate_pages(pages.select(*_PAGE_KEY, "words", "rules"))
    schema = (
        unique_pages.drop("rules")
        .schema.toNullable()
        .add("tables", from_arrow_type(_TABLES_TYPE))
    )
    page_tables = unique_pages.mapInArrow(_detect_tables_in_batches, schema)
    source_cols = "source_file", lit(PRIMARY).alias("extractor"), "page_number"
    if with_other_pages:
        return page_tables.select(*source_cols, inline_outer("tables"), "words")
    return page_tables.select(*source_cols, inline("tables"))


def extract_aligned_tables(pages: DataFrame) -> DataFrame:
    """Extract runs of two or more consecutive multi-cell text lines as tables, indexed within each file.

    Horizontally overlapping cells share a column. A line's cells in one column are concatenated; missing ones are null.
    """
    line_key = [*_PAGE_KEY, "y"]
    table_key = [*_PAGE_KEY, "run"]
    padded_right = col("right") + CELL_GAP * col("size") + _EPSILON
    words = _with_interval_groups(
        _words(pages.repartition(*_PAGE_KEY)), "cell", line_key, "left", padded_right
    )
    cell_bounds = F.min("left").alias("left"), F.max("right").alias("right")
    cells = words.groupBy(*line_key, "cell").agg(
        _concat_text("left", " "), *cell_bounds
    )

    is_single_cell_line = count("*").over(Window.partitionBy(*line_key)) == 1
    run_id = count_if("is_alone").over(Window.partitionBy(*_PAGE_KEY).orderBy("y"))
    table_cells = (
        cells.withColumn("is_alone", is_single_cell_line)
        .withColumn("run", run_id)
        .where("NOT is_alone")
    )
    aligned_cells = _with_interval_groups(
        table_cells, "column", table_key, "left", col("right") - _EPSILON
    )
    cell_texts = aligned_cells.groupBy(*table_key, "y", "column").agg(
        _concat_text("left", " ")
    )
    tables = stage(
        _assemble_table_rows(cell_texts, table_key, row="y", column="column").where(
            F.size("table_rows") > 1
        )
    )

    # The input may be skewed towards one report, so run the per-file window on table keys only.
    table_index = (
        row_number().over(
            Window.partitionBy("source_file").orderBy("page_number", "run")
        )
        - 1
    )
    indexed_tables = tables.join(
        tables.select(*table_key, table_index.alias("table_index")), table_key
    )
    null_page_number = lit(None).cast("int").alias("page_number")
    return indexed_tables.select(
        "source_file",
        lit(FALLBACK).alias("extractor"),
        null_page_number,
        "table_index",
        "table_rows",
    )


def _words(pages: DataFrame) -> DataFrame:
    return pages.select(*_PAGE_KEY, inline("words"))


def _concat_text(order_col: str, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, "text")))["text"], separator
    ).alias("text")


def _with_interval_groups(
    df: DataFrame,
    output_col: str,
    partition_cols: Sequence[str],
    start_col: str,
    end: Column,
) -> DataFrame:
    """Assign group ids to overlapping intervals. An interval starting after every earlier ``end`` opens a new group."""
    window = Window.partitionBy(*partition_cols).orderBy(start_col)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(output_col, col(start_col) > max_previous_end).withColumn(
        output_col, count_if(output_col).over(window)
    )


def _merge_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Merge matching pages of files with the same name. Without duplicates, words and rules are not shuffled."""
    if pages.groupBy(*_PAGE_KEY).count().where("count > 1").isEmpty():
        return pages
    return pages.groupBy(*_PAGE_KEY).agg(
        *(flatten(collect_list(name)).alias(name) for name in ("words", "rules"))
    )


def _detect_tables_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each page's ``rules`` with its detected ``tables``. Only pages without tables keep their ``words``."""
    for pages in (
        batch.slice(offset, 200)
        for batch in batches
        for offset in range(0, len(batch), 200)
    ):
        tables = list(map(_extract_page_tables, pages["words"], pages["rules"]))
        words = pages["words"].take(
            pa.array(
                [None if page_tables else i for i, page_tables in enumerate(tables)],
                pa.int32(),
            )
        )
        yield pages.select(_PAGE_KEY).append_column("words", words).append_column(
            "tables", pa.array(tables, _TABLES_TYPE)
        )


def _extract_page_tables(
    words: pa.ListScalar, rules: pa.ListScalar
) -> list[tuple[int, list]]:
    """Return the index and rows of each grid on the page that has more than one row."""
    boxes, tables = _find_ruled_cells(rules), []
    text_by_box = _cell_texts(boxes, words) if boxes else {}
    for index, grid in _number_grids(boxes):
        cells = {(box.top, box.left): text_by_box[box] for box in grid}
        tops, lefts = (sorted(set(edges)) for edges in zip(*cells))
        if len(tops) > 1:
            tables.append(
                (index, [[cells.get((top, left)) for left in lefts] for top in tops])
            )
    return tables


def _fields(structs: pa.ListScalar, *field_names: str) -> list[tuple]:
    """Return the given fields of a page's words or rules as tuples, or an empty list for a damaged page."""
    if not structs.is_valid:
        return []
    return list(
        zip(
            *(
                structs.values.field(name).to_numpy(zero_copy_only=False).tolist()
                for name in field_names
            )
        )
    )


def _find_ruled_cells(rules: pa.ListScalar) -> list[_Box]:
    """For each rule intersection, find the smallest box bounded by four rules that has it as its top-left corner.

    The page is swept bottom to top, tracking the horizontals that cross each vertical below the sweep line, nearest last.
    """
    segments = _fields(rules, "upright", *_Rule._fields)
    horizontals, verticals = (
        _merge_rule_segments(rule[1:] for rule in segments if rule[0] == is_vertical)
        for is_vertical in (False, True)
    )
    boxes, horizontals_below = [], defaultdict(list)
    for top in reversed(horizontals):
        candidates = verticals[
            bisect_left(verticals, top.begin, key=_AT) : bisect_right(
                verticals, top.end, key=_AT
            )
        ]
        sides = [rule for rule in candidates if _intersects(rule, top)]
        for next_index, left in enumerate(sides[:-1], start=1):
            closed_boxes = (
                _Box(top.at, left.at, bottom.at, right.at)
                for bottom in reversed(horizontals_below[left])
                for right in sides[next_index:]
                if bottom.at > top.at
                and right.at > left.at
                and _intersects(right, bottom)
            )
            boxes += islice(closed_boxes, 1)
        for side in sides:
            horizontals_below[side].append(top)
    return sorted(boxes)


def _merge_rule_segments(segments: Iterable[tuple]) -> list[_Rule]:
    """Snap parallel segments to shared lines, merge those that touch, and extend both ends by the snap tolerance."""
    lines, rules = [], []
    for position, begin, end in sorted(set(segments)):
        if not lines or position > lines[-1][-1].at + SNAP_TOLERANCE_POINTS + _EPSILON:
            lines.append([])
        lines[-1].append(_Rule(position, begin, end))
    for line in lines:
        intervals = []
        for _, begin, end in sorted(line, key=attrgetter("begin")):
            if (
                not intervals
                or begin > intervals[-1][1] + SNAP_TOLERANCE_POINTS + _EPSILON
            ):
                intervals.append([begin, end])
            elif end > intervals[-1][1]:
                intervals[-1][1] = end
        rules += [
            _Rule(
                line[0].at, begin - SNAP_TOLERANCE_POINTS, end + SNAP_TOLERANCE_POINTS
            )
            for begin, end in intervals
        ]
    return rules


def _intersects(a: _Rule, b: _Rule) -> bool:
    return b.begin <= a.at <= b.end and a.begin <= b.at <= a.end


def _cell_texts(boxes: Sequence[_Box], words: pa.ListScalar) -> dict[_Box, str]:
    """Map each box to its text, locating words by binary search on vertical and then horizontal position."""
    raw_words = _fields(words, "y", "left", "right", "size", "text")
    positioned_words = (
        _Word(y, (left + right) / 2, text, y - size * 0.3)
        for y, left, right, size, text in raw_words
    )
    words_by_height = sorted(
        (
            word
            for word in positioned_words
            if not (isnan(word.x) or isnan(word.height))
        ),
        key=_HEIGHT,
    )
    text_by_box = {}
    row_bounds = attrgetter("top", "bottom")
    for (top, bottom), row in groupby(sorted(boxes, key=row_bounds), row_bounds):
        row_words = sorted(
            _slice_by_position(words_by_height, _HEIGHT, top, bottom), key=_X
        )
        for box in row:
            lines = groupby(
                sorted(_slice_by_position(row_words, _X, box.left, box.right)), _Y
            )
            text_by_box[box] = "\n".join(
                [" ".join([word.text for word in line]) for _, line in lines]
            )
    return text_by_box


def _slice_by_position(
    sorted_words: list[_Word], get_position: attrgetter, begin: float, end: float
) -> list[_Word]:
    return sorted_words[
        bisect_left(sorted_words, begin, key=get_position) : bisect_left(
            sorted_words, end, key=get_position
        )
    ]


def _number_grids(boxes: Sequence[_Box]) -> Iterator[tuple[int, list[_Box]]]:
    """Group a page's sorted boxes into connected components by shared corners, and enumerate those with two or more."""
    boxes_by_corner, grids, visited = defaultdict(list), [], set()
    corners = [
        list(product((box.top, box.bottom), (box.left, box.right))) for box in boxes
    ]
    for box_index, box_corners in enumerate(corners):
        for corner in box_corners:
            boxes_by_corner[corner].append(box_index)
    for root in (
        box_index for box_index in range(len(boxes)) if box_index not in visited
    ):
        visited.add(root)
        grids.append([root])
        for box_index in grids[-1]:
            neighbours = (
                set().union(*map(boxes_by_corner.get, corners[box_index])) - visited
            )
            visited |= neighbours
            grids[-1] += neighbours
    return enumerate(
        [boxes[box_index] for box_index in grid] for grid in grids if len(grid) > 1
    )


def _assemble_table_rows(
    cells: DataFrame, table_key: Sequence[str], row: str, column: str
) -> DataFrame:
    """Pivot cell ``text`` into a nested ``table_rows`` array, ordered by distinct row and column positions."""
    column_positions = sort_array(
        collect_set(column).over(Window.partitionBy(*table_key))
    )
    text_by_column = map_from_entries(collect_list(struct(column, "text"))).alias(
        "texts"
    )
    rows = (
        cells.withColumn("columns", column_positions)
        .groupBy(*table_key, row, "columns")
        .agg(text_by_column)
    )
    aligned_rows = rows.withColumn(
        "cells",
        transform("columns", lambda position: try_element_at("texts", position)),
    )
    sorted_rows = sort_array(collect_list(struct(row, "cells")))
    return aligned_rows.groupBy(*table_key).agg(
        sorted_rows["cells"].alias("table_rows")
    )
