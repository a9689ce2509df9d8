"""The filtered similarity join against comparing each line with all earlier ones."""

import re
from random import Random

import pytest

from paytide.llm import line_dedup, queries
from paytide.llm.line_dedup import remove_similar_lines
from paytide.llm.staging import checkpointed, settle
from paytide.llm.text import WORD_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    assign_shuffled_ids,
    prose,
    read_stored_rows,
    table,
)
from tests.support.compare import assert_same_rows, get_physical_plan


def expected_deduplicated_rows(rows: list[tuple], percent: int) -> list[tuple]:
    earlier_by_size, results = {}, []
    for doc_id, text in sorted(rows):
        lines, removed = [] if text is None else text.split("\n"), []
        for number, line in enumerate(lines):
            words = frozenset(re.findall(WORD_PATTERN, line.lower()))
            sizes = range(len(words) * percent // 100, len(words) * 100 // percent + 1)
            earlier = (
                other for size in sizes for other in earlier_by_size.get(size, ())
            )
            if words and any(
                100 * len(words & other) >= percent * len(words | other)
                for other in earlier
            ):
                removed.append(number)
            earlier_by_size.setdefault(len(words), set()).add(words)
        rest = "\n".join(
            lines[number] for number in sorted(set(range(len(lines))) - set(removed))
        )
        results.append(
            (doc_id, None if text is None else rest, len(lines), len(removed), removed)
        )
    return results


@pytest.mark.parametrize(("percent", "bits", "slices"), [(80, 12, 3), (55, 6, 1)])
def test_exactly_the_lines_with_an_earlier_match_go(spark, percent, bits, slices):
    lines = [prose(n, 1 + n % 14, 16) for n in range(700)]
    lines += [
        replace_random_words(prose(n % 5, 10 + 30 * (n % 5)), n, n % 17)
        for n in range(1500)
    ]
    Random(0).shuffle(lines)
    long_line = prose(9, 30_000)
    texts = ["\n".join(lines[at : at + 20]) for at in range(0, len(lines), 20)]
    rows = assign_shuffled_ids(
        [
            *EDGE_CASE_TEXTS,
            *texts,
            long_line,
            replace_random_words(long_line, 1, 500),
            "again\n" * 5000,
        ]
    )
    assert_same_rows(
        remove_similar_lines(table(spark, rows), percent, bits, slices),
        expected_deduplicated_rows(rows, percent),
    )


def test_chains_thresholds_and_odd_ids_in_spark_sql_alone(spark, monkeypatch):
    plans = []

    def recording(store):
        return lambda frame: plans.append(get_physical_plan(frame)) or store(frame)

    for store in (settle, checkpointed):
        monkeypatch.setattr(line_dedup, store.__name__, recording(store))
    rows = [
        (1, "a b c d"),
        (2, "A b c d e\n\nb c d e f a\na b c x"),
        (None, "a b c d"),
        *[(3, " d  c\tb a \nz")] * 2,
    ]
    result = remove_similar_lines(table(spark, rows), rarity_bits=6)
    assert_same_rows(
        result.select("doc_id", "text", "removed_lines"),
        [
            (1, "a b c d", []),
            (2, "\na b c x", [0, 2]),
            (None, "a b c d", []),
            (3, "z", [0]),
            (3, "z", [0]),
        ],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|AS rarity",
        "".join([*plans, get_physical_plan(result)]),
    )


def test_full_sieves_and_uneven_gaps_change_no_result(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SIEVE_CELLS", 1)
    gaps = [" ", "  ", "\t", " \x0b", "\x0c\r"]
    lines = [replace_random_words(prose(n % 3, 40), n, n % 7) for n in range(300)] + [
        prose(n, 12) for n in range(10, 110)
    ]
    lines = [
        f" {line} ".replace(" ", gaps[n % len(gaps)]) for n, line in enumerate(lines)
    ]
    Random(1).shuffle(lines)
    rows = assign_shuffled_ids(
        ["\n".join(lines[at : at + 5]) for at in range(0, len(lines), 5)]
    )
    assert_same_rows(
        remove_similar_lines(table(spark, rows), rarity_bits=12, slices=1),
        expected_deduplicated_rows(rows, 80),
    )


def test_both_sides_of_the_join_share_one_pass_over_the_prefixes(spark):
    hashed = spark.range(3).selectExpr(
        "id AS doc_id", "id AS place", "sequence(1, 10 + int(id)) AS hashes"
    )
    distinct = settle(
        line_dedup._with_prefixes(hashed.selectExpr("*", "hashes AS tokens"), 80)
    )
    marked = line_dedup._with_settled_flag(
        distinct, distinct.where("doc_id = 1").select("doc_id", "place")
    )
    pairs = line_dedup._find_candidate_pairs(marked, 80, 0, 1)
    assert sorted(pair[:4] for pair in pairs.collect()) == [(2, 2, 0, 0), (2, 2, 1, 1)]
    executed, _ = get_physical_plan(pairs).split("\n+- == Initial Plan ==")
    assert executed.count("posexplode(prefix") == 1


def test_matches_at_the_threshold_are_found_across_size_bands(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_COMMON_TOKEN", 1)
    texts = []
    for size in range(2, 140):
        for missing in (size // 5, size // 5 + 1):
            words = [f"w{size}x{missing}x{n}" for n in range(size)]
            texts.append(
                "\n".join(
                    Random(size).sample([" ".join(words), " ".join(words[missing:])], 2)
                )
            )
    rows = assign_shuffled_ids(texts)
    assert_same_rows(
        remove_similar_lines(table(spark, rows), rarity_bits=16, slices=1),
        expected_deduplicated_rows(rows, 80),
    )


def test_no_documents(spark):
    assert remove_similar_lines(table(spark, []), rarity_bits=6).count() == 0


def test_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = expected_deduplicated_rows(
        read_stored_rows(data_dir, "documents", "doc_id", "text"), 80
    )
    assert_same_rows(queries.line_dedup(spark, data_dir), expected)
