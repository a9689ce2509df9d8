"""Isolation trees as arrays, for use inside tasks (Liu, Ting and Zhou, "Isolation Forest", 2008).

Many trees are grown and walked together, one depth at a time. At depth ``d`` every tree has
``2**d`` slots, and slot ``k`` leads to slots ``2k`` and ``2k + 1`` of the next depth. A point that
reaches a leaf keeps going left, so its slot at the bottom depth identifies its whole path.
"""

from typing import NamedTuple

import numpy as np

_EULER_GAMMA = 0.5772156649


class Level(NamedTuple):
    """The slots of one depth: sampled rows (0 for no node), split feature, and split value.

    Points at or below the split go left. It is infinite where there is a leaf or no node.
    """

    size: np.ndarray
    feature: np.ndarray
    split: np.ndarray


class Draws(NamedTuple):
    """The random choices for each tree and node number: features to try, and where to cut."""

    feature_order: np.ndarray
    cut: np.ndarray

    def at_depth(self, depth: int) -> "Draws":
        """The draws of one depth, in slot order."""
        numbers = slice(2**depth, 2 ** (depth + 1))
        order = self.feature_order[:, :, numbers]
        return Draws(order.reshape(len(order), -1), self.cut[:, numbers].ravel())


def depth_limit(sample_size: int) -> int:
    """The base-2 logarithm of the sample size, rounded up."""
    return int(sample_size - 1).bit_length()


def expected_path_length(size: np.ndarray | int) -> np.ndarray:
    """The mean depth at which a point is isolated among ``size`` points."""
    many = np.maximum(size, 3)
    return np.where(
        size > 2,
        2 * (np.log(many - 1) + _EULER_GAMMA) - 2 * (many - 1) / many,
        size == 2,
    )


def make_random_draws(trees: int, sample_size: int, features: int, seed: int) -> Draws:
    """The draws of one forest. They do not depend on the data, so all forests can share them."""
    random = np.random.default_rng(seed)
    nodes = 2 ** depth_limit(sample_size)
    feature_order = (
        random.random((features, trees, nodes)).argsort(axis=0).astype(np.int16)
    )
    return Draws(feature_order, random.random((trees, nodes)))


def draw_samples(rows: int, trees: int, sample_size: int, seed: int) -> np.ndarray:
    """Row numbers with one column per tree, drawn without replacement."""
    if rows <= sample_size:
        return np.broadcast_to(np.arange(rows)[:, None], (rows, trees))
    random = np.random.default_rng([seed, rows])
    return np.column_stack(
        [random.choice(rows, sample_size, replace=False) for _ in range(trees)]
    )


def grow_trees(
    points: np.ndarray, samples: np.ndarray, draws: Draws
) -> tuple[list[Level], np.ndarray]:
    """Grow a tree on each column of ``samples``; return the levels and each sample's bottom slot.

    The columns may hold several forests side by side, and each forest uses the same draws.
    """
    sample_size, trees = samples.shape
    values = points.astype(float).ravel()
    row_starts = (samples * points.shape[1]).ravel()
    slot = np.tile(np.arange(trees), sample_size)
    size = np.full(trees, sample_size)
    levels = []
    for depth in range(depth_limit(sample_size)):
        level, value = _split_nodes(
            values, row_starts, slot, size, draws.at_depth(depth)
        )
        levels.append(level)
        slot = slot + slot + (value > level.split.take(slot))
        size = np.bincount(slot, minlength=2 * len(size))
        size[::2] *= level.split < np.inf
    levels.append(make_leaf_level(size))
    return levels, slot.reshape(samples.shape)


def make_leaf_level(size: np.ndarray) -> Level:
    """A level in which nothing is split."""
    return Level(size, np.zeros(len(size), np.intp), np.full(len(size), np.inf))


def _split_nodes(
    values: np.ndarray,
    row_starts: np.ndarray,
    slot: np.ndarray,
    size: np.ndarray,
    draws: Draws,
) -> tuple[Level, np.ndarray]:
    """Choose the splits of one depth, and give each sample's value of its node's feature.

    A node tries its features in random order until one varies among its rows. If none does, it is
    a leaf. Few nodes need a second try, so only their rows are looked at again.
    """
    level = make_leaf_level(size)
    low = np.zeros(len(size))
    high = np.zeros(len(size))
    trying = np.flatnonzero(size > 1)
    members = np.arange(len(slot))
    draw, value = trying % len(draws.cut), None
    for choices in draws.feature_order:
        level.feature[trying], low[trying], high[trying] = (
            choices.take(draw),
            np.inf,
            -np.inf,
        )
        tried = values.take(row_starts + level.feature.take(slot))
        if value is None:
            value = tried
        else:
            value[members] = tried
        np.minimum.at(low, slot, tried)
        np.maximum.at(high, slot, tried)

        least = low.take(trying)
        greatest = high.take(trying)
        cut = least + draws.cut.take(draw) * (greatest - least)
        constant = least == greatest
        level.split[trying] = np.where(
            constant, np.inf, np.where(cut < greatest, cut, least)
        )
        if not constant.any():
            break
        trying, draw = trying[constant], draw[constant]
        is_trying = np.zeros(len(size), bool)
        is_trying[trying] = True
        again = np.flatnonzero(is_trying.take(slot))
        members = members[again]
        slot = slot[again]
        row_starts = row_starts[again]
    return level, value


def find_leaf_slots(levels: list[Level], points: np.ndarray) -> np.ndarray:
    """The bottom slot of every point (rows) in every tree (columns)."""
    values = points.ravel()
    row_starts = np.arange(0, points.size, points.shape[1])[:, None]
    slot = np.tile(np.arange(len(levels[0].size)), (len(points), 1))
    for level in levels[:-1]:
        slot = 2 * slot + (
            values.take(row_starts + level.feature.take(slot)) > level.split.take(slot)
        )
    return slot


def path_lengths(levels: list[Level]) -> np.ndarray:
    """For each bottom slot: the depth of its leaf, plus the depth that the leaf's rows would add."""
    unfinished = expected_path_length(np.arange(levels[0].size.max() + 1))
    length = unfinished[levels[0].size]
    for depth, level in enumerate(levels[1:], start=1):
        length = np.where(
            level.size > 0, depth + unfinished[level.size], np.repeat(length, 2)
        )
    return length


def feature_contributions(levels: list[Level], features: int) -> np.ndarray:
    """For each bottom slot and feature: how often splits on it halved the company on the way."""
    credit = np.zeros((len(levels[0].size), features))
    for parent, level in zip(levels, levels[1:]):
        credit = np.repeat(credit, 2, axis=0)
        nodes = np.flatnonzero(level.size)
        credit[nodes, parent.feature[nodes // 2]] += np.log2(
            parent.size[nodes // 2] / level.size[nodes]
        )
    return credit
