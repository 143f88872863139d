"""Test the exact corpus queries against their reference SQL, and the pipeline end to end."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from startgate.llm import queries, reference_sql
from startgate.llm.tables import store
from tests.comparing import assert_same_rows
from tests.llm.corpora import run_sql, make_partitioned_df, with_conflicting_columns
from tests.llm.test_language import generate_text


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, reference_sql.REPEATED_PASSAGES),
        (queries.nearest_embeddings, reference_sql.NEAREST_EMBEDDINGS),
        (queries.benchmark_contamination, reference_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_groups, reference_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["passages", "neighbours", "contamination", "near duplicates"],
)
def test_query_matches_reference_sql(spark, medium_data, query, statement):
    assert_same_rows(query(spark, medium_data), run_sql(statement, medium_data))


def write_input_tables(spark, data_dir, rows, benchmark_items):
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    document_rows = [
        (n, text, lang, None, text and len(text) or None) for n, text, lang in rows
    ]
    with_conflicting_columns(
        make_partitioned_df(spark, document_rows, **column_types)
    ).write.parquet(str(data_dir / "documents.parquet"))
    benchmark = {
        "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
        "text": pa.array(benchmark_items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_filters_or_transforms_expected_rows(spark, tmp_path):
    clean_rows = [
        (n, generate_text(lang, 200, n), lang)
        for n, lang in enumerate(["fore", "back"] * 10)
    ]
    # The card number is fake.
    benchmark_item = generate_text("fore", 25, 99)
    card_number = "4111 1111 1111 1111"
    rows = [
        *clean_rows,
        clean_rows[3],
        (20, generate_text("back", 30_000, 20), None),
        (21, f"{generate_text('fore', 90, 21)} {card_number}", "fore"),
        (30, None, None),
        (31, "", "fore"),
        (32, "12 + 34", "back"),
        (40, clean_rows[0][1], "fore"),
        (41, clean_rows[1][1] + " cba", "back"),
        (50, f"{generate_text('fore', 90, 50)} {benchmark_item}", "fore"),
    ]
    data_dir = write_input_tables(spark, tmp_path, rows, [benchmark_item])
    stage_dfs = [queries.read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], data_dir)))

    stage_rows = [{row.doc_id: row for row in df.collect()} for df in stage_dfs]
    assert [
        set(before) - set(after) for before, after in zip(stage_rows, stage_rows[1:])
    ] == [{30, 31, 32}, {40, 41}, {50}, set(), set()]
    assert (
        all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
        and stage_dfs[-1].count() == 22
    )
    assert [n for n, row in stage_rows[4].items() if row != stage_rows[0][n]] == [
        21
    ] and card_number not in stage_rows[4][21].text
    assert all(
        stage_rows[5][n].decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
        for n, row in stage_rows[4].items()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], []))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "packed_ids",
    ]
