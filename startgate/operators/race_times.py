"""Parse race times and compute the gap to the best time and the places gained after the first run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from startgate.functions import parsing
from startgate.operators import cleaning, validation
from startgate.schemas import LINE_KEY, RESULT_KEY
from startgate.sources.scratch import materialize


def compute_time_gaps(raw: DataFrame) -> DataFrame:
    """Return each result's times in centiseconds, gap to the best ranked time, and first-run rank.

    Unparseable times become null and do not cause a rejection. Only ranked results have a gap, whereas
    every result with a first-run time has a first-run rank.
    """
    parsed = cleaning.parse_raw_rows(
        validation.filter_accepted_rows(raw), "run_1_time", "run_2_time"
    )
    times = (
        parsing.parse_time_hundredths(col(f"{name}_time")).alias(f"{name}_cs")
        for name in ("total", "run_1", "run_2")
    )
    results = cleaning.deduplicate(
        parsed.select(*LINE_KEY, *RESULT_KEY, "total_rank", *times)
    )
    results = materialize(results.drop(*LINE_KEY))

    # Aggregate per race and first-run time, so window size is bounded by distinct times rather than race size.
    ranked_time = when(col("total_rank").isNotNull(), col("total_cs"))
    keyed_results = results.withColumn("first_run", coalesce("run_1_cs", lit(0)))
    race_window = Window.partitionBy("race_id")
    running_count = F.sum("n_tied").over(race_window.orderBy("first_run"))
    time_stats = (
        keyed_results.groupBy("race_id", "first_run")
        .agg(count("run_1_cs").alias("n_tied"), F.min(ranked_time).alias("best"))
        .withColumns(
            {
                "best": F.min("best").over(race_window),
                "run_1_rank": when(
                    col("n_tied") > 0, running_count - col("n_tied") + 1
                ).cast("int"),
            }
        )
    )
    gap = ranked_time - col("best")
    return keyed_results.join(time_stats, ["race_id", "first_run"]).select(
        *results.columns,
        gap.alias("gap_cs"),
        (gap / col("best")).alias("gap_share"),
        "run_1_rank",
        (col("run_1_rank") - col("total_rank")).alias("places_gained"),
    )
