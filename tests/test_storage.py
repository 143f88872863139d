"""Tests for warehouse tables, race file directories, exports and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from startgate import schemas
from startgate.operators.windows import desc_key
from startgate.plans.export import export_sorted
from startgate.sources import files, scratch, store
from startgate.sources.inputs import read_folder, read_table
from startgate.sources.warehouse import Warehouse
from tests.builders import (
    make_arrow_table,
    make_df,
    make_race_file,
    collect_sorted_tuples,
)


def collect_contents(df) -> dict[str, str]:
    names_by_source = {}
    for source_id, _, name in collect_sorted_tuples(df, "source_id", "row_pos", "name"):
        names_by_source[source_id] = names_by_source.get(source_id, "") + name
    return names_by_source


def test_upserts_replace_insert_and_delete_whole_race_files(spark, warehouse):
    table = warehouse["raw"]
    assert not table.exists() and collect_contents(table.read()) == {}
    table.replace(
        make_df(
            spark,
            make_race_file("a", "ABC")
            + make_race_file("b", "DE")
            + make_race_file("c", "F"),
        )
    )
    snapshot_df = table.read()
    table.upsert(make_df(spark, make_race_file("a", "X") + make_race_file("d", "YZ")))
    table.upsert(
        make_df(spark, make_race_file("d", "W")),
        keys=spark.createDataFrame([("c",), ("d",)], "source_id string"),
    )
    assert collect_contents(read_table(spark, table.location, schemas.RAW)) == {
        "a": "X",
        "b": "DE",
        "d": "W",
    }
    assert collect_contents(snapshot_df) == {"a": "ABC", "b": "DE", "c": "F"}

    assert table.obsolete_folders() == []
    table.compact()
    assert collect_contents(table.read()) == {"a": "X", "b": "DE", "d": "W"}
    assert len(table.obsolete_folders()) == 5 and all(
        Path(folder).exists() for folder in table.obsolete_folders()
    )


def test_exceeding_max_upserts_triggers_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "MAX_UPSERTS", 1)
    table = warehouse["raw"]
    for source_id, name in ("aA", "bB", "aC"):
        table.upsert(make_df(spark, make_race_file(source_id, name)))
    assert (
        collect_contents(table.read()) == {"a": "C", "b": "B"}
        and table.obsolete_folders()
    )


@pytest.mark.parametrize("most_named_files", [0, 100])
def test_lookup_returns_only_current_rows(
    spark, warehouse, monkeypatch, most_named_files
):
    monkeypatch.setattr(store, "MAX_NAMED_FILES", most_named_files)
    table = warehouse["raw"]
    table.replace(
        make_df(
            spark,
            make_race_file("a", "AB")
            + make_race_file("b", "AC")
            + make_race_file("c", "D"),
        )
    )
    table.upsert(make_df(spark, make_race_file("a", "E") + make_race_file("d", "A")))
    for name, expected in {"A": {"b": "A", "d": "A"}, "B": {}, "nobody": {}}.items():
        assert (
            collect_contents(
                table.lookup(spark.range(1).select(lit(name).alias("name")))
            )
            == expected
        )


def test_failed_write_leaves_table_unchanged(spark, warehouse, monkeypatch):
    table = warehouse["raw"]
    table.replace(make_df(spark, make_race_file("a", "ABC")))
    with monkeypatch.context() as patch:
        patch.setattr(files, "create_marker", lambda *_: 1 / 0)
        for write in (table.upsert, table.replace):
            with pytest.raises(ZeroDivisionError):
                write(make_df(spark, make_race_file("a", "X")))
    assert collect_contents(table.read()) == {"a": "ABC"}
    table.upsert(make_df(spark, make_race_file("b", "Y")))
    assert collect_contents(table.read()) == {"a": "ABC", "b": "Y"}


def test_table_location_can_be_overridden(spark, tmp_path):
    assert (
        Warehouse(spark, tmp_path, clean="/elsewhere")["clean"].location == "/elsewhere"
    )
    with pytest.raises(ValueError, match="claen"):
        Warehouse(spark, tmp_path, claen="/elsewhere")


def test_read_folder_filters_by_extension_and_skips_subfolders(spark, tmp_path):
    folder = tmp_path / "race files"
    for name in (
        "2024_Men's Slalom+1.parquet",
        "b.parquet",
        "c.bak",
        "not_used/d.parquet",
        "x=1/e.parquet",
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(
                make_race_file("known" if name == "b.parquet" else None, "A"),
                schemas.RAW,
            ),
            folder / name,
        )
    assert collect_sorted_tuples(
        read_folder(spark, str(folder)), "file_name", "source_id"
    ) == [
        ("2024_Men's Slalom+1.parquet", "2024_Men's Slalom+1.parquet"),
        ("b.parquet", "known"),
    ]


def test_export_is_globally_sorted_in_file_name_order(spark, tmp_path, tiny_slices):
    df = spark.range(100).select(
        "id", when(col("id") % 10 > 0, col("id") % 7).alias("rank")
    )
    folder = export_sorted(df, str(tmp_path), ["rank", desc_key("id")], rows_per_file=9)
    part_files = sorted(Path(folder).glob("*.parquet"))
    exported = [
        row
        for part_file in part_files
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]
    assert len(part_files) == 12 and [row["position"] for row in exported] == list(
        range(1, 101)
    )
    assert [row["id"] for row in exported] == sorted(
        range(100), key=lambda n: (n % 7 if n % 10 else 99, -n)
    )


def test_scratch_scope_cleans_up_only_its_own_data_in_shared_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        assert scratch.materialize(spark.range(5)).count() == 5
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1 and unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert scratch.shared_folder(cluster_session) == "hdfs:///shared"
