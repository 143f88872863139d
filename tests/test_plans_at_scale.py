"""Query plan tests for cluster performance: pruned scans, a single parse per page, and skew handling."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from startgate.operators import cleaning, crawl, extraction, validation
from startgate.queries import pages, reports
from startgate.sources.scratch import materialize
from tests.builders import make_df, make_race_file, make_race_history
from tests.comparing import assert_same_rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_leaderboard_prunes_unused_columns(spark, small_data, capsys):
    plan = get_query_plan(reports.season_leaderboards(spark, small_data), capsys)
    scanned_columns = set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns == {
        "source_id",
        "row_pos",
        "competition_location",
        "competition_type",
        "details_competition_type",
        "date",
        "rank",
        "name",
    }
    assert "SinglePartition" not in plan


def test_race_page_is_parsed_once_for_all_columns(spark, small_data, capsys):
    plan = get_query_plan(pages.assemble_raw_results(spark, small_data), capsys)
    assert len(re.findall(r"\(\d+\) MapInArrow", plan)) == 1


def test_leaderboard_filters_are_applied_before_shuffle(spark, small_data, capsys):
    leaderboard_df = reports.season_leaderboards(spark, small_data, 2024, "women")
    plan_details = get_query_plan(leaderboard_df, capsys).split("\n\n", 1)[1]
    assert max(
        plan_details.index("= 2024"), plan_details.index("Men")
    ) < plan_details.index("hashpartitioning")
    assert_same_rows(
        leaderboard_df,
        reports.season_leaderboards(spark, small_data).filter(
            "season = 2024 AND gender = 'women'"
        ),
    )


def test_season_filter_is_pushed_down_to_html_scan(spark, small_data, capsys):
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)",
        get_query_plan(pages.read_season_pages(spark, small_data), capsys),
    )
    (pushed_filters,) = [
        filters for filters, read_schema in scans if "html" in read_schema
    ]
    assert (
        "GreaterThanOrEqual(season_code,2025)" in pushed_filters
        and "LessThanOrEqual(season_code,2025)" in pushed_filters
    )


@pytest.mark.parametrize("query", [pages.assemble_raw_results, pages.walk_season_links])
def test_html_is_not_shuffled_when_ids_exceed_broadcast_limit(
    spark, small_data, configure, monkeypatch, capsys, query
):
    expected = query(spark, small_data).toArrow()
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(crawl, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(extraction, "BYTES_PER_CORE", 0)
    df = query(spark, small_data)
    exchange_and_sort_inputs = re.findall(
        r"\(\d+\) (?:\w*Exchange|Sort).*\nInput (.*)", get_query_plan(df, capsys)
    )
    assert exchange_and_sort_inputs and not any(
        "html" in columns for columns in exchange_and_sort_inputs
    )
    assert_same_rows(df, expected)


def count_scanned_rows(df) -> int:
    """Run a query and return the total rows output by its scans. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def test_race_and_season_reads_avoid_full_scan(spark, warehouse, configure):
    configure("spark.sql.adaptive.enabled", False)
    history_df = make_df(spark, make_race_history(400, starters=10))
    raw, clean, features = (warehouse[name] for name in ("raw", "clean", "features"))
    raw.replace(history_df)
    features.replace(clean.replace(cleaning.build_clean_rows(history_df)))

    # A micro-batch looks up its files in the raw store, and its athletes' seasons in the clean table.
    batch_df = materialize(
        cleaning.with_season(
            cleaning.parse_raw_rows(
                make_df(spark, make_race_history(400, 10)[2000:2010])
            )
        )
    )
    for df in (
        raw.lookup(batch_df.select(*raw.key)),
        clean.lookup(batch_df.select(*warehouse["athlete_points"].key)),
        features.read(2025, 2025),
        features.read().filter("date >= '2032-01-01'"),
    ):
        assert 10 <= count_scanned_rows(df) < 4_000 / 5


def test_large_race_file_is_written_as_multiple_part_files(spark, warehouse, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_positions = explode(sequence(lit(1), lit(8_000)))
    warehouse["raw"].replace(
        make_df(spark, make_race_file("huge", "A")).withColumn("row_pos", row_positions)
    )
    row_counts = [
        pq.read_metadata(part_file).num_rows
        for part_file in Path(warehouse.location("raw")).rglob("*.parquet")
    ]
    assert sum(row_counts) == 8_000 and max(row_counts) < 2_000


def test_large_race_file_triggers_skew_join_when_broadcast_is_disabled(
    spark, configure, capsys
):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    for name, value in settings.items():
        configure(name, value)
    row_positions = explode(
        sequence(lit(1), when(col("source_id") == "huge", 20_000).otherwise(1))
    )
    files_df = make_df(
        spark, make_race_file("huge", "A") + make_race_file("bad", [None])
    )
    raw_df = materialize(files_df.withColumn("row_pos", row_positions).repartition(8))

    clean_df = cleaning.build_clean_rows(validation.filter_accepted_rows(raw_df))
    assert clean_df.toArrow().num_rows == 20_000
    assert "skew=true" in get_query_plan(clean_df, capsys)
