"""Project the current season's standings from the start lists of its remaining races."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from startgate.functions import race
from startgate.ml import training
from startgate.ml.families import BOOSTING, POINTS
from startgate.operators import standings
from startgate.operators.sets import union_by_name
from startgate.operators.windows import desc_key
from startgate.plans import ingest, upcoming
from startgate.sources.warehouse import Warehouse

WINNER_POINTS = 100.0


def project_standings(
    results: DataFrame, start_lists: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the ``projection`` table with each athlete's earned and expected points for the latest season.

    Remaining starts are those in that season dated after the latest race in ``results``. Their points are
    predicted by gradient-boosted trees trained on all results, using point-in-time form features.
    """
    inputs = upcoming.start_list_inputs(start_lists, results, warehouse)
    model = training.fit_model(upcoming.training_rows(results), BOOSTING, POINTS)

    latest_date = lit(ingest.newest_race_date(results))
    in_season = race.season(col("date")) == race.season(latest_date)
    predictions = training.score(
        model, inputs.filter(in_season & (col("date") > latest_date)), "estimate"
    )
    expected_points = least(greatest("estimate", lit(0.0)), lit(WINNER_POINTS)).alias(
        "expected"
    )
    starts = union_by_name(
        results.filter(in_season).select("gender", "name", "wcp"),
        predictions.select("gender", "name", expected_points),
    )
    totals = (
        starts.groupBy("gender", "name")
        .agg(
            coalesce(F.sum("wcp"), lit(0)).alias("wcp"),
            count("expected").alias("n_remaining"),
            # Sum as decimals so the result is order-independent and equal projections tie exactly.
            coalesce(
                F.sum(col("expected").cast("decimal(15, 12)")).cast("double"), lit(0.0)
            ).alias("expected_wcp"),
        )
        .withColumns(
            {
                "season": race.season(latest_date),
                "total": col("wcp") + col("expected_wcp"),
            }
        )
    )
    ranked = standings.with_position(
        totals, ["gender"], [desc_key("total"), "name"], "projected_position"
    )
    return warehouse["projection"].replace(ranked)
