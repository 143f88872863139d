"""Heuristic baseline forecasts used to benchmark the trained models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    collect_list,
    size,
    sort_array,
    struct,
)

from startgate.operators import form, ranking, standings
from startgate.sources.spread import materialize_bucketed

BASELINES = ("bib", "last_race", "form")
RESULT_COLUMNS = (
    "race_id",
    "name",
    "date",
    "discipline",
    "bib",
    "total_rank",
    "wcp",
    "podium",
)


def compute_baseline_scores(results_df: DataFrame) -> DataFrame:
    """Materialize one row per result with a score per baseline, computed only from pre-race information.

    ``bib`` favours low start numbers, ``last_race`` is the athlete's points in their previous race and
    ``form`` is their mean points over the previous ten. The output is bucketed by race, ready for ranking.
    """
    scores_df = form.with_athlete_form_as_of(results_df).select(
        "race_id",
        "name",
        "date",
        "total_rank",
        "podium",
        (-col("bib").cast("int")).cast("double").alias("bib"),
        col("wcp_last_1").cast("double").alias("last_race"),
        col("wcp_last_10").alias("form"),
    )
    return materialize_bucketed(scores_df, "race_id", basis=results_df)


def unpivot_baseline_scores(scores_df: DataFrame) -> DataFrame:
    """Unpivot to one row per result and ``baseline``, with its ``score``."""
    return ranking.per_score(scores_df, BASELINES, "baseline", "score")


def compare_favourites_to_podium(
    scores_df: DataFrame, baseline: str = "form"
) -> DataFrame:
    """Return one row per race comparing a baseline's top three picks with the actual podium."""
    picked_winner = (col("predicted_rank") == 1) & col("total_rank").eqNullSafe(1)
    favourites_df = (
        ranking.top_picks(scores_df, baseline)
        .groupBy("race_id")
        .agg(
            F.min("date").alias("date"),
            sort_array(collect_list(struct("predicted_rank", "name")))["name"].alias(
                "favourites"
            ),
            bool_or(picked_winner).alias("winner_picked"),
        )
    )
    hits = size(array_intersect("favourites", "actual_podium"))
    return favourites_df.join(
        standings.summarize_race_outcomes(scores_df), "race_id"
    ).select(
        "race_id",
        "date",
        "favourites",
        "actual_podium",
        hits.alias("hits"),
        "winner_picked",
    )
