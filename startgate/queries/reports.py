"""Reports on race results: standings, podiums, selector options, data profiles and baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession

from startgate.operators import (
    baselines,
    cleaning,
    form,
    profiles,
    ranking,
    selection,
    splits,
    standings,
)
from startgate.operators.sets import distinct_rows
from startgate.operators.windows import SortOrder, desc_key
from startgate.plans.export import export_sorted
from startgate.queries import common
from startgate.schemas import LINE_KEY, RESULT_KEY
from startgate.sources.scratch import create_scratch_dir

NEWEST_RACE_FIRST = (desc_key("date"), "race_id", "total_rank", "name")


def season_leaderboards(
    spark: SparkSession,
    data_dir: str,
    season: int | None = None,
    gender: str | None = None,
) -> DataFrame:
    """Return the top ten athletes by World Cup points per season and gender, optionally filtered by either."""
    return standings.leaderboards(
        common.load_filtered_results(spark, data_dir, season=season, gender=gender)
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full standings for each season and gender."""
    return standings.season_standings(common.load_results(spark, data_dir))


def discipline_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten per discipline, season and gender, with their gap to the leader."""
    return standings.discipline_leaderboards(common.load_results(spark, data_dir))


def nation_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's points and top scorer per season."""
    return standings.nation_standings(common.load_results(spark, data_dir))


def athlete_season_points(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return World Cup points per athlete and season raced, optionally filtered by name."""
    return standings.athlete_points(
        common.load_filtered_results(spark, data_dir, name=name), ["season"]
    )


def athlete_season_history(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    seasons: tuple[int, int] = standings.CHARTED_SEASONS,
) -> DataFrame:
    """Return each athlete's gap-filled World Cup points over a range of seasons, optionally filtered by name."""
    return standings.build_season_history(
        common.load_filtered_results(spark, data_dir, name=name), *seasons
    )


def actual_podiums(
    spark: SparkSession, data_dir: str, race_id: str | None = None
) -> DataFrame:
    """Return each race's podium including ties, optionally filtered by race ID."""
    return standings.actual_podiums(
        common.load_filtered_results(spark, data_dir, race_id=race_id)
    )


def selector_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered season, athlete and recent-race options for dashboard selectors."""
    return selection.selector_lists(
        cleaning.with_season(common.load_typed_rows(spark, data_dir))
    )


def slice_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for the latest women's season, the top athlete and the latest race."""
    columns = (*RESULT_KEY, "season", "gender", "date", "total_rank", "wcp")
    return selection.opening_selections(
        common.load_materialized_results(spark, data_dir, *columns)
    )


def export_sorted_results(
    spark: SparkSession, data_dir: str, order: SortOrder = NEWEST_RACE_FIRST
) -> DataFrame:
    """Export all results globally sorted and numbered, then read the exported files back."""
    columns = ("date", "race_id", "total_rank", "name", "country", "total_time", "wcp")
    results = common.load_results(spark, data_dir).select(*columns)
    return spark.read.parquet(export_sorted(results, create_scratch_dir(spark), order))


def podium_rate_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down podium rate and points by the home race, course setter, bib, start time and season phase flags."""
    return profiles.podium_rate_by_flag(common.load_results(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of athletes, races and venues per season and gender, with totals."""
    columns = (*LINE_KEY, *RESULT_KEY, "date", "gender", "location")
    return profiles.approx_distinct_counts(
        distinct_rows(common.load_typed_rows(spark, data_dir).select(*columns))
    )


def approx_input_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the numeric model inputs (age and form) per discipline."""
    results = common.load_materialized_results(
        spark, data_dir, *form.HISTORY_COLUMNS, "age"
    )
    return profiles.approx_quantiles(form.with_running_form(results))


def _load_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.compute_baseline_scores(
        common.load_materialized_results(spark, data_dir, *baselines.RESULT_COLUMNS)
    )


def rank_starters_by_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the starters in each race by each baseline: bib, previous race and form."""
    ranked_df = ranking.rank_in_race(
        baselines.unpivot_baseline_scores(_load_baseline_scores(spark, data_dir)),
        "score",
        ["baseline"],
    )
    return ranked_df.select(
        "baseline", *RESULT_KEY, "score", "predicted_rank", "predicted_podium", "podium"
    )


def baseline_podium_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each baseline's predicted top three against the actual podiums, by training and holdout split."""
    scores_df = _load_baseline_scores(spark, data_dir)
    unpivoted_df = baselines.unpivot_baseline_scores(
        scores_df.withColumn("split", splits.split_label(scores_df))
    )
    return ranking.as_confusion(
        ranking.evaluate_picks(unpivoted_df, "score", ["baseline", "split"])
    )


def form_favourites_vs_podium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each race's top three starters by form with the actual podium."""
    return baselines.compare_favourites_to_podium(
        _load_baseline_scores(spark, data_dir)
    )
