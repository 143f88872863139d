"""Encode feature rows as model input vectors.

The encoding is fitted on the training set with two aggregations and then embedded in built-in
pipeline stages, so loading and scoring a saved model requires only Spark.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import PolynomialExpansion, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    collect_set,
    count,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    stddev_pop,
    struct,
)

from startgate import schemas

# Column names for the encoded input vector and its degree-2 polynomial expansion.
ENCODED, TERMS = "encoded", "terms"
MAX_CATEGORIES = 1_000


class EmptyTrainingSetError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class InputColumns:
    """A model's input columns, grouped by encoding type."""

    numeric: Sequence[str] = schemas.NUMERIC_INPUTS
    categorical: Sequence[str] = schemas.CATEGORICAL_INPUTS
    binary: Sequence[str] = schemas.FLAGS


def fill_missing_team_means(features: DataFrame) -> DataFrame:
    """Impute 0 for the team means, which are null for rows without a country."""
    return features.fillna(
        0, [name for name in schemas.FORM.names if name.startswith("team_")]
    )


@dataclass(frozen=True)
class Encoding:
    """The mean and standard deviation of each numeric input, and the categories of each categorical input."""

    n_rows: int
    means: Mapping[str, float]
    stds: Mapping[str, float]
    categories: Mapping[str, Sequence[str]]
    binary: Sequence[str]

    @classmethod
    def learn(
        cls, train: DataFrame, inputs: InputColumns = InputColumns()
    ) -> "Encoding":
        """Fit the encoding on the training set, using the population standard deviation."""
        n_rows, means, stds = train.agg(
            count("*"),
            array(*(avg(name) for name in inputs.numeric)),
            array(*(stddev_pop(name) for name in inputs.numeric)),
        ).first()
        if not n_rows:
            raise EmptyTrainingSetError("There are no training rows")
        categories = (
            _collect_categories(train, inputs.categorical) if inputs.categorical else []
        )
        if any(len(values) > MAX_CATEGORIES for values in categories):
            raise ValueError(
                f"A categorical input may have at most {MAX_CATEGORIES} values"
            )
        return cls(
            n_rows,
            dict(zip(inputs.numeric, means)),
            dict(zip(inputs.numeric, stds)),
            dict(zip(inputs.categorical, categories)),
            inputs.binary,
        )

    @property
    def width(self) -> int:
        """The length of an encoded vector."""
        return len(self.means) + len(self._one_hot()) + len(self.binary)

    def scale(self, name: str) -> float:
        """Return the divisor for a numeric input: its standard deviation, or 1 if it is constant."""
        return self.stds[name] or 1.0

    def stages(self) -> list[Transformer]:
        """Return the pipeline stages that add ``encoded``: standardized, one-hot and binary inputs, in that order."""
        derived = self._standardised() | self._one_hot()
        select_list = ", ".join(
            ["*", *(f"{sql} AS `{name}`" for name, sql in derived.items())]
        )
        return [
            SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=[*derived, *self.binary], outputCol=ENCODED),
        ]

    def columns(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select one column per element of ``encoded``, followed by ``passthrough_cols``."""
        derived = self._standardised() | self._one_hot()
        return df.select(
            *(expr(sql).alias(name) for name, sql in derived.items()),
            *self.binary,
            *passthrough_cols,
        )

    def design_matrix(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the encoded inputs in readable form: a ``z_`` column per numeric input and an ``indicators`` array."""
        indicators = array(*map(expr, self._one_hot().values()), *self.binary)
        standardized = (
            expr(sql).alias(name) for name, sql in self._standardised().items()
        )
        return df.select(
            *passthrough_cols, *standardized, indicators.alias("indicators")
        )

    def drift(self, holdout: DataFrame) -> DataFrame:
        """Return each numeric input's training statistics and its mean standardized value in the holdout set."""
        input_stats = [
            struct(
                lit(name).alias("input_name"),
                lit(self.n_rows).cast("long").alias("n_train"),
                lit(self.means[name]).alias("train_mean"),
                lit(self.stds[name]).alias("train_std"),
                lit(self.scale(name)).alias("scale"),
                avg(expr(sql)).alias("holdout_shift"),
            )
            for name, sql in zip(self.means, self._standardised().values())
        ]
        return holdout.agg(array(*input_stats).alias("inputs")).select(inline("inputs"))

    def _standardised(self) -> dict[str, str]:
        return {
            f"z_{name}": f"(`{name}` - ({mean!r}D)) / {self.scale(name)!r}D"
            for name, mean in self.means.items()
        }

    def _one_hot(self) -> dict[str, str]:
        """Return a 0/1 SQL expression per known category. Unseen values encode as all zeros."""
        return {
            f"{name}_is_{index}": f"int(`{name}` <=> {_to_sql_literal(value)})"
            for name, values in self.categories.items()
            for index, value in enumerate(values)
        }


def _collect_categories(df: DataFrame, names: Sequence[str]) -> list[list[str]]:
    # Spark has no whole-stage codegen for collect_set aggregations, so deduplicate first to shrink the input.
    values = (
        F.slice(sort_array(collect_set(name)), 1, MAX_CATEGORIES + 1) for name in names
    )
    return df.select(*names).distinct().agg(array(*values)).first()[0]


def _to_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def polynomial_stage() -> Transformer:
    """Return the stage that adds ``terms``: the encoded inputs, their squares and their pairwise products."""
    return PolynomialExpansion(degree=2, inputCol=ENCODED, outputCol=TERMS)


def term_factors(width: int) -> list[tuple[int, int]]:
    """Return the 1-based input indices ``(i, j)`` for each element of ``terms``. ``j`` is 0 for a linear term."""
    return [
        factors
        for last in range(1, width + 1)
        for factors in [(last, 0), *((first, last) for first in range(1, last + 1))]
    ]


def compute_term_stats(train: DataFrame, encoding: Encoding) -> DataFrame:
    """Compute the minimum, maximum and mean absolute value of each term over the training set."""
    terms = PipelineModel([*encoding.stages(), polynomial_stage()]).transform(train)
    summary = Summarizer.metrics("min", "max", "normL1", "count").summary(col(TERMS))
    factors = from_json(
        lit(json.dumps(term_factors(encoding.width))), "array<array<int>>"
    )
    metrics = (
        vector_to_array(col(f"summary.{name}")).alias(name)
        for name in ("min", "max", "normL1")
    )
    return (
        terms.agg(summary.alias("summary"))
        .select("summary.count", factors.alias("factors"), *metrics)
        .select("count", inline(arrays_zip("factors", "min", "max", "normL1")))
        .select(
            col("factors")[0].alias("i"),
            col("factors")[1].alias("j"),
            col("min").alias("min_value"),
            col("max").alias("max_value"),
            (col("normL1") / col("count")).alias("mean_abs"),
        )
    )
