"""Parse PDF reports in bulk, extracting the words and ruling lines of each page.

Supports the subset of PDF that report generators produce: unencrypted files with a plain cross-reference
table, uncompressed or Flate streams, and unrotated Courier text in WinAnsi encoding. Files are split into
pages and repartitioned before parsing, so a long report does not cause a straggler task.
"""

import re
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from paytide.sources.feeds import scan_repartitioned
from paytide.sources.landing import is_packed
from paytide.sources.listing import list_files, with_content

# Coordinates are in points, with y increasing downwards. A rule spans ``begin`` to ``end`` at
# coordinate ``at``, which is x for a vertical (``upright``) rule and y for a horizontal one.
_WORD_TYPE = pa.struct(
    {**dict.fromkeys(["y", "left", "right", "size"], pa.float64()), "text": pa.string()}
)
_RULE_TYPE = pa.struct(
    {"upright": pa.bool_(), **dict.fromkeys(["at", "begin", "end"], pa.float64())}
)
_PAGE_FIELDS = {
    "source_file": pa.string(),
    "page_number": pa.int32(),
    "damaged": pa.bool_(),
}
_CONTENT_STREAM_SCHEMA = pa.schema({**_PAGE_FIELDS, "drawing": pa.binary()})
_PAGE_LAYOUT_SCHEMA = pa.schema(
    {**_PAGE_FIELDS, "words": pa.list_(_WORD_TYPE), "rules": pa.list_(_RULE_TYPE)}
)

_CHARACTER_WIDTH = 0.6
_WORD_GAP = 2
_MAX_RULE_THICKNESS = 1
_PARSE_ERRORS = (zlib.error, ArithmeticError, LookupError, TypeError, ValueError)

_OBJECT_REF_PATTERN = re.compile(rb"(\d+)\s+\d+\s+R")
_TOKEN_PATTERN = re.compile(
    rb"""([-+]?(?:\d+\.?\d*|\.\d+))       # a number
       | <([0-9A-Fa-f\s]*)>               # a string in hexadecimal
       | ([A-Za-z'"][A-Za-z*]*|\()        # an operator, or the start of a string
       | %[^\r\n]* | /[^\s/\[\]()<>%]*    # a comment or a name, which are not needed""",
    re.VERBOSE,
)
_STRING_PART_PATTERN = re.compile(
    rb"\\([0-7]{1,3})|\\(\r\n|.)|([()])|[^\\()]+", re.DOTALL
)
_ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}


def read_pdf_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``words`` and ``rules`` of each page of the ``*.pdf`` files in a directory or packed table.

    An unreadable file produces a single row flagged as ``damaged``, with a null page number. A page
    with a malformed content stream is also flagged, and has no words or rules.
    """
    is_pdf = col("file_path").endswith(".pdf")
    if is_packed(path):
        files = (
            scan_repartitioned(spark, path, "pdf_files")
            .toDF("file_path", "content")
            .where(is_pdf)
        )
    else:
        files = with_content(list_files(spark, path).where(is_pdf), path)
    pages = files.mapInArrow(
        _split_into_pages, from_arrow_schema(_CONTENT_STREAM_SCHEMA)
    ).repartition("source_file", "page_number")
    return pages.mapInArrow(_parse_pages, from_arrow_schema(_PAGE_LAYOUT_SCHEMA))


def _split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            try:
                streams = enumerate(
                    _extract_content_streams(content.as_py() or b""), start=1
                )
                pages = [
                    {"page_number": page_number, "drawing": stream}
                    for page_number, stream in streams
                ]
            except _PARSE_ERRORS:
                pages = []
            rows = [
                {"source_file": path, "damaged": not pages, **page}
                for page in pages or [{}]
            ]
            yield pa.RecordBatch.from_pylist(rows, _CONTENT_STREAM_SCHEMA)


def _extract_content_streams(content: bytes) -> Iterator[bytes]:
    """Yield the decoded content stream of each page, in page tree order."""
    if not content.startswith(b"%PDF-"):
        raise ValueError("not a PDF file")
    xref_offset = int(re.findall(rb"startxref\s+(\d+)\s+%%EOF", content)[-1])
    xref_table, _, trailer = content[xref_offset:].partition(b"trailer")
    offsets, object_number = {}, 0
    for first_field, _, entry_type in re.findall(
        rb"(\d+)\s+(\d+)(?:\s+([nf]))?", xref_table
    ):
        if entry_type == b"n":
            offsets[object_number] = int(first_field)
        object_number = object_number + 1 if entry_type else int(first_field)
    end_offsets = dict(pairwise(sorted({*offsets.values(), xref_offset, len(content)})))

    def resolve_refs(refs: bytes) -> list[bytes]:
        start_offsets = [offsets[int(ref)] for ref in _OBJECT_REF_PATTERN.findall(refs)]
        return [content[start : end_offsets[start]] for start in start_offsets]

    def resolve_key(obj: bytes, key: bytes) -> list[bytes]:
        refs_match = re.search(rb"/%s\s*(\[[^\]]*\]|\d+\s+\d+\s+R)" % key, obj)
        return resolve_refs(refs_match[1] if refs_match else b"")

    def decode_stream(obj: bytes) -> bytes:
        header, data = re.split(rb"stream\r?\n", obj, maxsplit=1)
        return (
            zlib.decompress(data)
            if b"/FlateDecode" in header
            else data.rpartition(b"endstream")[0]
        )

    stack = resolve_key(resolve_key(trailer, b"Root")[0], b"Pages")
    visited = set()
    while stack:
        node = stack.pop()
        if node in visited:
            raise ValueError("the page tree has a loop")
        visited.add(node)
        if b"/Kids" in node:
            stack += resolve_key(node, b"Kids")[::-1]
        else:
            stream_groups = (
                ([obj] if b"stream" in obj else resolve_refs(obj))
                for obj in resolve_key(node, b"Contents")
            )
            yield b"\n".join(
                decode_stream(obj) for group in stream_groups for obj in group
            )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in (
        batch.slice(offset, 200).to_pylist()
        for batch in batches
        for offset in range(0, len(batch), 200)
    ):
        for page in pages:
            try:
                interpreter = _ContentStreamInterpreter(page["drawing"] or b"")
                page.update(words=interpreter.words(), rules=interpreter.rules)
            except _PARSE_ERRORS:
                page["damaged"] = True
        yield pa.RecordBatch.from_pylist(pages, _PAGE_LAYOUT_SCHEMA)


def _parse_operators(drawing: bytes) -> Iterator[tuple[str, list]]:
    """Yield each operator in a content stream with its numeric and string operands."""
    operands, position = [], 0
    while token := _TOKEN_PATTERN.search(drawing, position):
        position, (number, hex_digits, keyword) = token.end(), token.groups()
        if number:
            operands.append(float(number))
        elif hex_digits is not None:
            hex_digits = b"".join(hex_digits.split()).decode()
            operands.append(bytes.fromhex(hex_digits + "0" * (len(hex_digits) % 2)))
        elif keyword == b"(":
            parts, depth = [], 1
            while depth:
                part = _STRING_PART_PATTERN.match(drawing, position)
                depth += (part[3] == b"(") - (part[3] == b")")
                octal, escaped = part[1], part[2]
                parts.append(
                    bytes([int(octal, 8) % 256])
                    if octal
                    else _ESCAPES.get(escaped, escaped or part[0])
                )
                position = part.end()
            operands.append(b"".join(parts[:-1]))
        elif keyword:
            yield keyword.decode(), operands
            operands = []


class _ContentStreamInterpreter:
    """Interpret a content stream, collecting its characters and ruling lines.

    Rotation is not supported, so a transformation matrix is stored as ``(scale_x, scale_y, x, y)``.
    """

    def __init__(self, drawing: bytes):
        self.characters: list[tuple] = []
        self.rules: list[tuple] = []
        self.state = {
            "cm": (1, -1, 0, 0),
            "Tf": 1,
            "Tc": 0,
            "Tw": 0,
            "Tz": 100,
            "TL": 0,
        }
        self.line = self.cursor = (1, 1, 0, 0)
        state_stack, paths = [], []
        for operator, operands in _parse_operators(drawing):
            match operator, operands:
                case "Tj" | "TJ", _:
                    self._show(operands)
                case "Td" | "TD", [x, y]:
                    self.line = self.cursor = _compose_transform(self.line, 1, 1, x, y)
                    self.state["TL"] = -y if operator == "TD" else self.state["TL"]
                case "Tm", [scale_x, _, _, scale_y, x, y]:
                    self.line = self.cursor = (scale_x, scale_y, x, y)
                case "BT", _:
                    self.line = self.cursor = (1, 1, 0, 0)
                case "T*" | "'" | '"', _:
                    self.state.update(zip(["Tw", "Tc"], operands[:-1]))
                    self.line = self.cursor = _compose_transform(
                        self.line, 1, 1, 0, -self.state["TL"]
                    )
                    self._show(operands[-1:])
                case "Tf" | "Tc" | "Tw" | "Tz" | "TL", [value]:
                    self.state[operator] = value
                case "cm", [scale_x, _, _, scale_y, x, y]:
                    self.state["cm"] = _compose_transform(
                        self.state["cm"], scale_x, scale_y, x, y
                    )
                case "q", _:
                    state_stack.append(dict(self.state))
                case "Q", _ if state_stack:
                    self.state = state_stack.pop()
                case "m", [x, y]:
                    paths.append([(x, y)])
                case "l", [x, y]:
                    paths[-1].append((x, y))
                case "h", _:
                    paths[-1].append(paths[-1][0])
                case "re", [x, y, width, height]:
                    paths.append(
                        [
                            (x, y),
                            (x + width, y),
                            (x + width, y + height),
                            (x, y + height),
                            (x, y),
                        ]
                    )
                case "S" | "s" | "B" | "B*" | "b" | "b*" | "f" | "F" | "f*" | "n", _:
                    for path in paths if operator != "n" else ():
                        self._paint(
                            path + path[:1] * (operator[0] in "sb"),
                            is_stroked=operator[0] not in "fF",
                        )
                    paths = []

    def words(self) -> list[tuple]:
        words, in_word = [], False
        for y, left, right, size, character in sorted(self.characters):
            if (
                in_word
                and not character.isspace()
                and y == words[-1][0]
                and left - words[-1][2] < _WORD_GAP
            ):
                words[-1] = (y, words[-1][1], right, size, words[-1][4] + character)
            elif in_word := not character.isspace():
                words.append((y, left, right, size, character))
        return words

    def _show(self, operands: list) -> None:
        scale_x, scale_y, x, y = _compose_transform(self.state["cm"], *self.cursor)
        font_size = self.state["Tf"]
        horizontal_scale = self.state["Tz"] / 100
        advance = 0.0
        baseline = round(y, 2)
        glyph_width = _CHARACTER_WIDTH * font_size * horizontal_scale
        for operand in operands:
            if isinstance(operand, float):
                advance -= operand / 1000 * font_size * horizontal_scale
                continue
            for character in operand.decode("cp1252", "replace"):
                left = x + scale_x * advance
                self.characters.append(
                    (
                        baseline,
                        left,
                        left + scale_x * glyph_width,
                        abs(font_size * scale_y),
                        character,
                    )
                )
                advance += (
                    glyph_width
                    + (self.state["Tc"] + self.state["Tw"] * (character == " "))
                    * horizontal_scale
                )
        self.cursor = _compose_transform(self.cursor, 1, 1, advance, 0)

    def _paint(self, path: list[tuple], is_stroked: bool) -> None:
        """Record a rule for each axis-aligned segment of a stroked path, or for a whole filled path if it is thin."""
        points = [
            _compose_transform(self.state["cm"], 1, 1, *point)[2:] for point in path
        ]
        for shape in pairwise(points) if is_stroked else [points]:
            xs, ys = zip(*shape)
            for is_vertical, cross_axis, main_axis in ((True, xs, ys), (False, ys, xs)):
                if (
                    max(cross_axis) - min(cross_axis)
                    < _MAX_RULE_THICKNESS
                    <= max(main_axis) - min(main_axis)
                ):
                    self.rules.append(
                        (
                            is_vertical,
                            (min(cross_axis) + max(cross_axis)) / 2,
                            min(main_axis),
                            max(main_axis),
                        )
                    )


def _compose_transform(
    outer: tuple, scale_x: float, scale_y: float, x: float, y: float
) -> tuple:
    """Return the matrix that applies the given scale and translation, followed by ``outer``."""
    return (
        outer[0] * scale_x,
        outer[1] * scale_y,
        outer[0] * x + outer[2],
        outer[1] * y + outer[3],
    )
