"""Chronological train/holdout splits and cross-validation folds, grouped by race."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from startgate.operators.windows import desc_key, with_row_number
from startgate.sources.scratch import materialize

TRAIN, HOLDOUT = "train", "holdout"
TRAIN_FRACTION = 0.9
NUM_FOLDS = 3


def _count_starters_per_race(results: DataFrame, *extra_keys: str) -> DataFrame:
    return results.groupBy("race_id", *extra_keys).agg(count("*").alias("n_starters"))


def split_races(
    results: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Number races chronologically and assign the first ``train_fraction`` of them to the training set."""
    races = materialize(_count_starters_per_race(results, "date"))
    n_train = math.floor(races.count() * Fraction(str(train_fraction)))
    split = when(col("race_no") <= n_train, TRAIN).otherwise(HOLDOUT)
    return with_row_number(races, [], ["date", "race_id"], "race_no").select(
        "race_id", "date", "race_no", "n_starters", split.alias("split")
    )


def split_label(results: DataFrame, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Return an expression that labels a row as train or holdout from its ``date`` and ``race_id``.

    Comparing each row with the last training race avoids a join with the race table.
    """
    train_races = split_races(results, train_fraction).filter(col("split") == TRAIN)
    cutoff = train_races.agg(F.max(struct("date", "race_id"))).first()[0]
    if cutoff is None:
        return lit(HOLDOUT)
    date = col("date")
    is_train = (date < cutoff.date) | (
        (date == cutoff.date) & (col("race_id") <= cutoff.race_id)
    )
    return when(is_train, TRAIN).otherwise(HOLDOUT)


def train_holdout_split(
    results: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split results into training and holdout DataFrames."""
    split = split_label(results, train_fraction)
    return results.filter(split == TRAIN), results.filter(split == HOLDOUT)


def assign_folds(races: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Assign races to folds round-robin, in descending order of ``n_starters``.

    Fold sizes then differ by at most the row count of the largest race.
    """
    numbered = with_row_number(
        materialize(races), [], [desc_key("n_starters"), "race_id"], "turn"
    )
    return numbered.select(
        "race_id",
        "n_starters",
        ((col("turn") - 1) % num_folds).cast("int").alias("fold"),
    )


def with_folds(train_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add the ``fold`` of each row's race."""
    return train_df.join(
        assign_folds(_count_starters_per_race(train_df), num_folds).select(
            "race_id", "fold"
        ),
        "race_id",
    )
