"""Helpers for building small test corpora. All words and texts are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "block draw kept key line node place position range_no row_no score size text_bytes unwanted_id".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Étage étage two three 日本語 😀\x00nul",
    "a b c d",
    "x" * 5000 + " " + "x" * 4999 + "y",
    "tick " * 300,
    "same line\n\nsame line\r\nsame line\n",
]


def prose(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    rng, words = Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"e{seed}x{i}"
    return " ".join(words)


def assign_shuffled_ids(texts: list) -> list[tuple]:
    """Pair each text with a random unique ID, including negative IDs and IDs beyond 32 bits."""
    return list(zip(Random(0).sample(range(-(2**40), 2**40), len(texts)), texts))


def table(
    spark: SparkSession, rows: list[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Create a multi-partition DataFrame of an ID and string columns, plus extra columns with conflicting names."""
    id_column, *string_columns = columns.split()
    schema = pa.schema(
        {id_column: pa.int64(), **dict.fromkeys(string_columns, pa.string())}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())
