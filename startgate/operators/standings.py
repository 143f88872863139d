"""Standings, leaderboards and podiums computed from deduplicated results with a ``season`` column.

Ties on points are broken by name, in ascending code point order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from startgate.functions.race import PODIUM_SIZE
from startgate.operators.windows import (
    SortOrder,
    desc_key,
    with_row_number,
    top_n_per_group,
)
from startgate.sources.scratch import materialize

LEADERBOARD_KEY = ("season", "gender")
LEADERBOARD_SIZE = 10
# The first and last season of an athlete's history chart.
CHARTED_SEASONS = (2015, 2024)
# The result columns required to compute season standings.
RESULT_COLUMNS = (*LEADERBOARD_KEY, "name", "total_rank", "podium", "wcp")

POINTS_DESC_ORDER = (desc_key("wcp"), "name")


def with_position(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str = "position"
) -> DataFrame:
    """Add a 1-based integer position within each group, scaling to very large groups."""
    return with_row_number(materialize(rows), keys, order, name).withColumn(
        name, col(name).cast("int")
    )


def athlete_points(
    results: DataFrame, keys: Sequence[str] = LEADERBOARD_KEY
) -> DataFrame:
    """Sum each athlete's points, grouped by ``keys``."""
    return results.groupBy("name", *keys).agg(F.sum("wcp").alias("wcp"))


def leaders(
    points: DataFrame,
    keys: Sequence[str] = LEADERBOARD_KEY,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top ``size`` athletes per group from pre-aggregated points."""
    return top_n_per_group(points, keys, POINTS_DESC_ORDER, size, "position").select(
        *keys, "position", "name", "wcp"
    )


def leaderboards(
    results: DataFrame,
    keys: Sequence[str] = LEADERBOARD_KEY,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top ``size`` athletes per group by total points."""
    return leaders(athlete_points(results, keys), keys, size)


def discipline_leaderboards(
    results: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the leaderboards per discipline, with each athlete's points gap to the leader in ``behind``."""
    keys = (*LEADERBOARD_KEY, "discipline")
    leader_points = F.max("wcp").over(Window.partitionBy(*keys))
    return leaderboards(results, keys, size).withColumn(
        "behind", leader_points - col("wcp")
    )


def season_standings(results: DataFrame) -> DataFrame:
    """Return the full standings per season and gender, including athletes without points."""
    totals = results.groupBy(*LEADERBOARD_KEY, "name").agg(
        count("*").alias("starts"),
        count_if(col("total_rank") == 1).alias("wins"),
        F.sum("podium").alias("podiums"),
        F.sum("wcp").alias("wcp"),
    )
    return with_position(totals, LEADERBOARD_KEY, POINTS_DESC_ORDER)


def standings_movement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the standings for the ``after`` results, with each athlete's points and position from ``before``."""
    previous_standings = season_standings(before).select(
        *LEADERBOARD_KEY,
        "name",
        col("wcp").alias("wcp_before"),
        col("position").alias("position_before"),
    )
    return (
        season_standings(after)
        .drop("wins", "podiums")
        .join(previous_standings, [*LEADERBOARD_KEY, "name"], "left")
    )


def nation_standings(results: DataFrame) -> DataFrame:
    """Rank countries by points per season, men and women combined, and include each country's top scorer."""
    sum_exprs = [F.sum(name).alias(name) for name in ("wcp", "podiums")]
    athlete_totals = (
        results.filter(col("country").isNotNull())
        .withColumnRenamed("podium", "podiums")
        .groupBy("season", "country", "name")
        .agg(*sum_exprs)
    )
    country_totals = athlete_totals.groupBy("season", "country").agg(
        *sum_exprs,
        count("*").alias("n_athletes"),
        F.min(struct(-col("wcp"), "name"))["name"].alias("top_athlete"),
    )
    return with_position(country_totals, ["season"], [desc_key("wcp"), "country"])


def build_season_history(
    results: DataFrame, first: int = CHARTED_SEASONS[0], last: int = CHARTED_SEASONS[1]
) -> DataFrame:
    """Return each athlete's points and a ``raced`` flag for every season from ``first`` to ``last`` inclusive."""
    if first > last:
        raise ValueError(f"The first season, {first}, lies after the last, {last}")
    season_totals = [
        struct(
            lit(season).alias("season"),
            F.sum(when(col("season") == season, col("wcp"))).alias("wcp"),
        )
        for season in range(first, last + 1)
    ]
    history = (
        results.groupBy("name")
        .agg(array(*season_totals).alias("seasons"))
        .select("name", inline("seasons"))
    )
    return history.withColumn("raced", col("wcp").isNotNull()).fillna({"wcp": 0})


def actual_podiums(results: DataFrame) -> DataFrame:
    """Return each race's podium finishers, including ties, with bar height and display order for charting."""
    podium_finishers = results.filter(col("total_rank") <= PODIUM_SIZE).select(
        "race_id",
        "name",
        "date",
        "country",
        "total_rank",
        (PODIUM_SIZE + 1 - col("total_rank")).alias("bar_height"),
    )
    return with_position(
        podium_finishers, ["race_id"], ["total_rank", "name"], "display_order"
    )


def summarize_race_outcomes(results: DataFrame) -> DataFrame:
    """Return one row per race with its starter count and podium names in rank order."""
    podium_entry = when(col("total_rank") <= PODIUM_SIZE, struct("total_rank", "name"))
    return results.groupBy("race_id").agg(
        count("*").alias("n_starters"),
        sort_array(collect_list(podium_entry))["name"].alias("actual_podium"),
    )
