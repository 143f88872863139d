"""Helpers for building small test corpora. All text defined here is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Ünï\u00a0côdé 日本語 😀", "a\x00b \x1c c"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket",
    "block",
    "cell",
    "component",
    "content",
    "count",
    "hits",
    "host",
    "kept",
    "length",
    "n_words",
    "passages",
    "path",
    "payload",
    "rank",
    "score",
    "shard",
    "source_id",
    "start",
    "text_key",
    "verdict",
    "words",
)


def random_words(seed: int, n_words: int, vocabulary: int = 5_000) -> list[str]:
    """Return a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return rows.withColumns({name: lit("given") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs and add the conflicting columns."""
    return with_conflicting_columns(
        make_partitioned_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def make_partitioned_df(
    spark: SparkSession, rows, **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples with the given schema, in at most three partitions."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).coalesce(3)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(statement))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(rows: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    return any(
        node in get_physical_plan(rows)
        for node in ("EvalPython", "InArrow", "InPandas")
    )
