"""Sliced windows must match native Spark windows exactly while splitting large groups across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    last,
    row_number,
    spark_partition_id,
    when,
)

from startgate.operators.windows import (
    OrderedGroups,
    SortKey,
    desc_key,
    with_row_number,
    to_sort_keys,
    top_n_per_group,
)
from startgate.sources.scratch import materialize
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: two large groups (one with a null key) and many small ones, with ties and nulls in the sort columns."""
    rng = random.Random(5)
    data = [
        (
            rng.choice(["large", "large", None, f"small {rng.randrange(40)}"]),
            rng.choice([None, 0.0, 0.0, 0.1, rng.random()]),
            rng.choice([None, "", 'é"\\\n', "\U0001f3bf", "￿", "a"]),
            row_id,
            rng.randrange(100),
        )
        for row_id in range(600)
    ]
    return materialize(
        spark.createDataFrame(
            data, "key string, score double, label string, id int, value int"
        )
    )


def build_native_window(partition_by, order_by):
    return Window.partitionBy(*partition_by).orderBy(
        *(key.column() for key in to_sort_keys(order_by))
    )


@pytest.mark.parametrize(
    ("keys", "order"),
    [
        (["key"], [desc_key("score"), "label", "id"]),
        (
            ["key"],
            [SortKey("label", descending=True, nulls_last=False), desc_key("id")],
        ),
        ([], ["label", desc_key("key"), "id"]),
    ],
)
def test_row_number_matches_native_window(rows, tiny_slices, keys, order):
    assert OrderedGroups(rows, keys, order).slices == 8
    assert_same_rows(
        with_row_number(rows, keys, order, "n"),
        rows.withColumn("n", row_number().over(build_native_window(keys, order))),
    )


@pytest.mark.parametrize(("partitions", "reach"), [(8, 1), (8, 9), (150, 25)])
def test_trailing_frames_match_native_window_across_slices(
    rows, tiny_slices, configure, partitions, reach
):
    configure("spark.sql.shuffle.partitions", partitions)

    def build_columns(window):
        return {
            "sum": F.sum("value").over(window.rowsBetween(-reach, 0)),
            "far": lag("value", reach).over(window),
        }

    groups = OrderedGroups(rows, ["key"], ["label", "id"])
    assert groups.slices == partitions
    expected = rows.withColumns(
        build_columns(build_native_window(["key"], ["label", "id"]))
    )
    assert_same_rows(groups.compute(rows, build_columns, reach), expected)


def test_lookback_skips_non_matching_rows(rows, tiny_slices):
    sparse_condition = col("value") < 2

    def build_columns(window):
        return {
            "seen": last(when(sparse_condition, col("id")), ignorenulls=True).over(
                window
            )
        }

    window = build_native_window(["key"], ["id"])
    expected = rows.withColumns(
        {**build_columns(window), "n": count_if(sparse_condition).over(window)}
    )
    assert_same_rows(
        OrderedGroups(rows, ["key"], ["id"]).compute(
            rows, build_columns, 1, count="n", among=sparse_condition
        ),
        expected,
    )


def test_large_group_is_split_across_partitions(rows, tiny_slices):
    numbered_df = with_row_number(rows, ["key"], ["id"], "n").select(
        "n", spark_partition_id().alias("task")
    )
    partition_sizes = numbered_df.groupBy("task").agg(count_if(col("n") > 0)).collect()
    assert max(size for _, size in partition_sizes) <= 600 / 8 + 1


def test_small_groups_are_not_sliced(rows, tiny_slices):
    assert OrderedGroups(rows, ["value"], ["id"]).slices == 1


def test_empty_input(rows, tiny_slices):
    assert with_row_number(rows.limit(0), ["key"], ["id"], "n").count() == 0


def test_top_n_applies_partial_limit_before_shuffle(rows, capsys):
    top_df = top_n_per_group(rows, ["key"], [desc_key("score"), "id"], 3, "place")
    numbered_df = rows.withColumn(
        "place",
        row_number().over(build_native_window(["key"], [desc_key("score"), "id"])),
    )
    assert_same_rows(top_df, numbered_df.filter("place <= 3"))
    top_df.explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out
