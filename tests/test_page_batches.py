"""Tests for the limit on how many parsed pages a task holds in memory."""

import pyarrow as pa

from startgate.functions.markup import Selector
from startgate.operators import extraction


def test_extracted_records_are_yielded_in_bounded_batches(spark, monkeypatch):
    pages_df = spark.range(0, 250, 1, 1).selectExpr(
        "id", "concat('<b>', id, '</b>') AS html"
    )
    captured_funcs = []
    original_map_in_arrow = type(pages_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(pages_df), "mapInArrow", spy_map_in_arrow)
    extracted_df = extraction.extract_fields(pages_df, {"bold": Selector("b")})
    assert sorted(map(tuple, extracted_df.collect())) == [
        (n, str(n)) for n in range(250)
    ]
    assert [
        len(batch)
        for batch in captured_funcs[0]([pa.record_batch({"html": [b"<b>x</b>"] * 250})])
    ] == [100, 100, 50]
