"""Data profiling: row count reconciliation, distinct counts, quantiles and podium rates per flag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    xxhash64,
)

from startgate import schemas
from startgate.functions import race
from startgate.operators import cleaning, validation
from startgate.operators.sets import union_by_name
from startgate.sources.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error under 1%.
SKETCH_BITS = 14


def dataset_summary(raw: DataFrame) -> DataFrame:
    """Return one row that reconciles raw and result row counts, with exact race, athlete and season counts."""
    rejected = validation.find_rejected_files(raw)
    results = materialize(
        cleaning.build_results(raw, rejected).select(
            "race_id", "name", "date", "season"
        )
    )
    is_training = race.is_training(col("competition_type")).alias("training")
    line_counts = (
        raw.groupBy(*schemas.LINE_KEY, is_training)
        .count()
        .join(rejected, "source_id", "left")
    )

    partial_summaries = union_by_name(
        line_counts.agg(
            F.sum("count").alias("n_raw_rows"),
            F.sum(col("count") - 1).alias("n_repeated"),
            count("reason").alias("n_quarantined"),
            count_if(col("reason").isNull() & col("training")).alias("n_training"),
        ),
        results.groupBy("race_id", "date", "season")
        .count()
        .agg(
            F.sum("count").alias("n_results"),
            count("*").alias("n_races"),
            count_distinct("season").alias("n_seasons"),
            F.max("date").alias("latest_date"),
            F.max("season").alias("latest_season"),
        ),
        results.agg(count_distinct("name").alias("n_athletes")),
    )
    summary = partial_summaries.agg(
        *(F.max(name).alias(name) for name in partial_summaries.columns)
    )
    summary = summary.fillna(
        0, [name for name in summary.columns if name.startswith("n_")]
    )
    return summary.select(
        "n_raw_rows",
        "n_repeated",
        "n_quarantined",
        "n_training",
        expr("n_raw_rows - n_repeated - n_quarantined - n_training - n_results").alias(
            "n_duplicates"
        ),
        "n_results",
        "n_races",
        "n_athletes",
        "n_seasons",
        "latest_date",
        "latest_season",
    )


def approx_distinct_counts(clean_df: DataFrame) -> DataFrame:
    """Estimate distinct athletes, races and venues per season and gender, per season, and overall.

    The HyperLogLog sketches are built in one pass and merged to get the rollup totals.
    """
    source_columns = {
        "approx_athletes": "name",
        "approx_races": "race_id",
        "approx_venues": "location",
    }
    # Hash values first so that empty strings are counted; the sketch would otherwise ignore them.
    sketches = (
        cleaning.with_season(clean_df)
        .groupBy(col("season").cast("string").alias("season"), "gender")
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(xxhash64(column), SKETCH_BITS).alias(name)
                for name, column in source_columns.items()
            ),
        )
    )
    totals = sketches.rollup("season", "gender").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in source_columns
        ),
    )
    return totals.fillna("all", ["season", "gender"])


def approx_quantiles(
    features: DataFrame,
    input_cols: Sequence[str] = schemas.NUMERIC_INPUTS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate quantiles of numeric input columns per discipline, ignoring nulls."""
    probabilities = [percentile / 100 for percentile in percentiles]
    profiles = [
        struct(
            lit(name).alias("input_name"),
            count(name).alias("n_values"),
            percentile_approx(
                col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("values"),
        )
        for name in input_cols
    ]
    return (
        features.groupBy("discipline")
        .agg(array(*profiles).alias("profiles"))
        .select("discipline", inline("profiles"))
        .select("*", posexplode("values").alias("index", "approx_value"))
        .withColumn("percent", get(lit(list(percentiles)), "index"))
        .select("discipline", "input_name", "percent", "n_values", "approx_value")
    )


def podium_rate_by_flag(
    results: DataFrame, flags: Sequence[str] = schemas.CONTEXT_FLAGS
) -> DataFrame:
    """Compute the podium rate and mean points per discipline, flag and flag value."""
    # Pre-aggregate by flag combination so that only a few hundred rows need to be unpivoted.
    totals = results.groupBy("discipline", *flags).agg(
        count("*").alias("n"),
        F.sum("podium").alias("podium"),
        F.sum("wcp").alias("wcp"),
    )
    unpivoted = totals.unpivot(
        ["discipline", "n", "podium", "wcp"], list(flags), "flag", "flag_value"
    )
    return unpivoted.groupBy("discipline", "flag", "flag_value").agg(
        F.sum("n").alias("starts"),
        F.sum("podium").alias("podiums"),
        (F.sum("podium") / F.sum("n")).alias("podium_rate"),
        (F.sum("wcp") / F.sum("n")).alias("mean_wcp"),
    )
