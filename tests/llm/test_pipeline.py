"""End-to-end corpus pipeline tests on synthetic data, checking that each stage's results reach the token shards."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from paytide.llm.token_files import read_token_files
from paytide.llm.tokenizing import default_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, prose, table

DOCUMENT_COLUMNS = "doc_id source text"


def write_tables(
    spark, folder, documents: list[tuple], benchmark_items: list[tuple]
) -> str:
    table(spark, documents, DOCUMENT_COLUMNS).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, benchmark_items, "item_id text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_stages_drop_expected_documents_and_tokens_follow_mix_order(spark, tmp_path):
    benchmark_text = prose(999, 30)
    clean = {n: prose(n, 100) for n in range(30)} | {30: prose(30, 3000)}
    contaminated = {100: f"{prose(100, 60)} {benchmark_text}"}
    duplicates = {200: clean[0], 201: replace_random_words(clean[1], 0, 1)}
    low_quality = {300 + n: text for n, text in enumerate(EDGE_CASE_TEXTS)}
    rows = [
        (n, ["a", "b", None][n % 3], text)
        for n, text in (clean | contaminated | duplicates | low_quality).items()
    ]
    data_dir = write_tables(
        spark, tmp_path, [*rows, rows[5]], [(1, benchmark_text), (2, None)]
    )

    stage_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, stage_df, data_dir).write.option("maxRecordsPerFile", 7).parquet(
            f"{tmp_path}/{name}"
        )
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert stage_df.schema == input_df.schema
        ids_by_stage.append(
            [
                row.doc_id
                for row in stage_df.orderBy(
                    "_metadata.file_name", "_metadata.row_index"
                ).collect()
            ]
        )
    assert [set(ids) for ids in ids_by_stage[:3]] == [
        {*clean, *contaminated, *duplicates},
        {*clean, *contaminated},
        {*clean},
    ]
    assert max(Counter(ids_by_stage[3]).values()) > 1

    _, last_stage = corpus_pipeline.STAGES[-1]
    output_rows = last_stage(spark, stage_df, data_dir).orderBy("start").collect()
    assert [row.doc_id for row in output_rows] == ids_by_stage[3]
    assert (
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/tokens")
        .orderBy("start")
        .collect()
        == output_rows
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    token_rows = read_token_files(spark, f"{tmp_path}/tokens").collect()
    assert all(
        tokenizer.decode(row.ids[:-1]) == clean[row.doc_id] for row in token_rows
    )


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
