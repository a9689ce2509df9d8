"""Reference table extraction for one PDF page: flood fill for ruled tables and a line scan for aligned tables."""

from bisect import bisect
from collections.abc import Callable, Iterable
from itertools import groupby, product

from pyspark.sql import Row


def ruled_grids(page: Row) -> list[list[list]]:
    xs, ys = (
        [
            cluster[0]
            for cluster in _cluster_by_gap(
                (rule.at for rule in page.rules if rule.upright == vertical), 3
            )
        ]
        for vertical in (1, 0)
    )

    def has_border(vertical: bool, position: float, midpoint: float) -> bool:
        return any(
            rule_vertical == vertical
            and abs(rule_pos - position) <= 3
            and start <= midpoint <= end
            for rule_vertical, rule_pos, start, end in page.rules
        )

    def get_connected_squares(square: tuple[int, int]) -> list:
        row, column = square
        if not (0 <= row < len(ys) - 1 and 0 <= column < len(xs) - 1):
            return []
        y = (ys[row] + ys[row + 1]) / 2
        x = (xs[column] + xs[column + 1]) / 2
        row_neighbours = [
            (row, column + 2 * side - 1)
            for side in (0, 1)
            if not has_border(True, xs[column + side], y)
        ]
        return row_neighbours + [
            (row + 2 * side - 1, column)
            for side in (0, 1)
            if not has_border(False, ys[row + side], x)
        ]

    squares = set(product(range(len(ys) - 1), range(len(xs) - 1)))
    cell_by_square = {
        square: min(component)
        for component in _find_connected_components(squares, get_connected_squares)
        if component <= squares
        for square in component
    }

    def get_neighbours(square: tuple[int, int]) -> set:
        return cell_by_square.keys() & set(
            product(*((i - 1, i, i + 1) for i in square))
        )

    cell_by_word = {
        word: cell_by_square.get((bisect(ys, word.y) - 1, bisect(xs, word.left) - 1))
        for word in page.words
    }

    def get_cell_text(cell: tuple[int, int]) -> str:
        cell_words = (
            word for word, word_cell in cell_by_word.items() if word_cell == cell
        )
        return "\n".join(
            " ".join(word.text for word in line)
            for line in _group_into_lines(cell_words)
        )

    grids = [
        {cell_by_square[square] for square in component}
        for component in _find_connected_components(cell_by_square, get_neighbours)
    ]
    return [
        [
            [
                get_cell_text((y, x)) if (y, x) in cells else None
                for x in sorted(set(columns))
            ]
            for y in sorted(set(rows))
        ]
        for cells in grids
        if len(cells) > 1
        for rows, columns in [zip(*cells)]
    ]


def extract_aligned_tables(page: Row) -> list[list[list]]:
    lines, tables = [], []
    for words in _group_into_lines(page.words):
        cells = []
        for word in words:
            left, _, prefix = (
                cells.pop()
                if cells and word.left - cells[-1][1] <= 2 * word.size
                else (word.left, 0, "")
            )
            cells.append((left, word.right, f"{prefix} {word.text}".lstrip()))
        lines.append(cells)
    for block in (
        list(group)
        for is_multi_cell, group in groupby(lines, lambda cells: len(cells) > 1)
        if is_multi_cell
    ):
        all_cells = [cell for cells in block for cell in cells]
        columns = _find_connected_components(
            all_cells,
            lambda cell: [
                other
                for other in all_cells
                if other[0] < cell[1] and cell[0] < other[1]
            ],
        )
        tables.append(
            [
                [
                    " ".join(cell[2] for cell in line if cell in column) or None
                    for column in columns
                ]
                for line in block
            ]
        )
    return [rows for rows in tables if len(rows) > 1]


def _group_into_lines(words: Iterable[Row]) -> list[list[Row]]:
    return [list(line) for _, line in groupby(sorted(words), lambda word: word.y)]


def _cluster_by_gap(values: Iterable[float], gap: float) -> list[list[float]]:
    values = set(values)
    return [
        sorted(cluster)
        for cluster in _find_connected_components(
            values,
            lambda value: [other for other in values if abs(other - value) <= gap],
        )
    ]


def _find_connected_components(nodes: Iterable, get_neighbours: Callable) -> list[set]:
    components = []
    for start in sorted(nodes):
        if not any(start in component for component in components):
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = {
                    neighbour for node in frontier for neighbour in get_neighbours(node)
                } - component
            components.append(component)
    return components
