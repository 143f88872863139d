"""Form features: the recent cup points of an athlete or a national team in one discipline.

There are two kinds. *Running* form is used in the feature table. Its means include the current
race, so they describe a result but partly leak the target. *As-of* form uses strictly earlier
days only, so it is safe for forecasting.

The data may be heavily skewed towards one name or nation; see ``windows``. Every function scans
the results several times, so pass a stored or materialized table.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    map_from_entries,
    min_by,
    reverse,
    row_number,
    struct,
    try_element_at,
    when,
)

from startgate.operators.windows import (
    OrderedGroups,
    SortKey,
    desc_key,
    top_n_per_group,
)
from startgate.sources.scratch import materialize
from startgate.sources.spread import compute_task_count

# The number of races, or team days, in each rolling mean.
FORM_WINDOW_SIZES = (10, 5)

ATHLETE_KEY = ("name", "discipline")
TEAM_KEY = ("country", "discipline")
# The result columns required to compute form.
HISTORY_COLUMNS = ("race_id", "name", "date", "country", "discipline", "wcp")

_TEAM_DAY_KEY = [*TEAM_KEY, "date"]
_CAREER_ORDER = ("date", "race_id")
# The partition keys and sort order for each kind of running form, keyed by column prefix.
_ROLLING_WINDOWS = {
    "wcp": (ATHLETE_KEY, ("date", "race_id")),
    "team_wcp": (TEAM_KEY, ("name", "date", "race_id")),
}


def _with_rolling_form(
    rows: DataFrame,
    basis: DataFrame,
    prefix: str,
    sizes: Sequence[int],
    n_rows: int | None = None,
) -> DataFrame:
    keys, order = _ROLLING_WINDOWS[prefix]
    has_key = col(keys[0]).isNotNull()

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        means = {
            f"{prefix}_last_{size}": when(
                has_key, avg("wcp").over(window.rowsBetween(1 - size, 0))
            )
            for size in sizes
        }
        return {
            **means,
            f"{prefix}_last_1": when(has_key, lag("wcp", 1, 0).over(window)).otherwise(
                0
            ),
        }

    groups = OrderedGroups(basis.select(*keys, *order, "wcp"), keys, order, n_rows)
    return groups.compute(rows, build_form_columns, reach=max(*sizes, 2) - 1)


def with_athlete_form(
    results_df: DataFrame, sizes: Sequence[int] = FORM_WINDOW_SIZES
) -> DataFrame:
    """Add the athlete's rolling mean points, including the current race, and the previous race's points."""
    return _with_rolling_form(results_df, results_df, "wcp", sizes)


def with_team_form(
    results_df: DataFrame,
    sizes: Sequence[int] = FORM_WINDOW_SIZES,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Add running form per team, ordered by name first and then by date. A null country gives null means.

    If ``results_df`` is expensive to recompute, pass a stored copy of the same results as ``basis``.
    """
    basis = results_df if basis is None else basis
    return _with_rolling_form(results_df, basis, "team_wcp", sizes)


def with_running_form(
    results_df: DataFrame, sizes: Sequence[int] = FORM_WINDOW_SIZES
) -> DataFrame:
    """Add the athlete and team form used in the feature table.

    Both use windows partitioned by name, so results bucketed by ``name`` are not shuffled. If a name has
    too many rows for one task, or any name or points value is null, each falls back to a sliced window.
    """
    n_rows, n_complete = results_df.agg(
        count("*"), count_if(isnotnull("name") & isnotnull("wcp"))
    ).first()
    if (
        n_complete == n_rows
        and OrderedGroups(results_df, ["name"], _CAREER_ORDER, n_rows).slices == 1
    ):
        return _with_form_by_name(results_df, sizes)
    return _with_rolling_form(
        _with_rolling_form(results_df, results_df, "wcp", sizes, n_rows),
        results_df,
        "team_wcp",
        sizes,
        n_rows,
    )


def _career_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(SortKey(name).column() for name in _CAREER_ORDER)
    )


def _compute_team_lookback_sums(results_df: DataFrame, reach: int) -> DataFrame:
    """For each name and team, sum the points of the 0, 1, ... ``reach`` team rows before the athlete's first row."""
    member_key = ["name", *TEAM_KEY]
    team_results_df = results_df.filter(col("country").isNotNull()).select(
        *member_key, *_CAREER_ORDER, "wcp"
    )
    member_window = _career_window(member_key)
    recent_points = array(
        "wcp", *(lag("wcp", offset).over(member_window) for offset in range(1, reach))
    )
    latest_df = team_results_df.withColumns(
        {"tail": recent_points, "next": lead("wcp").over(member_window)}
    ).filter(isnull("next"))
    recent_points_df = materialize(
        latest_df.select(*member_key, array_compact("tail").alias("tail"))
    )

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        # Every member has at least one result, so ``reach`` preceding members cover ``reach`` results.
        preceding_points = collect_list("tail").over(window.rowsBetween(-reach, -1))
        return {"before": F.slice(flatten(reverse(preceding_points)), 1, reach)}

    members_df = OrderedGroups(recent_points_df, TEAM_KEY, ["name"]).compute(
        recent_points_df, build_lookback_columns, reach
    )
    prefix_sums = array_compact(
        array(
            *accumulate(
                (get("before", offset) for offset in range(reach)), initial=lit(0)
            )
        )
    )
    map_entries = collect_list(struct(struct(*TEAM_KEY), prefix_sums))
    # Materializing discards this table's partitioning, so Spark can't reshuffle the results to match it.
    return materialize(
        members_df.groupBy("name").agg(map_from_entries(map_entries).alias("_lead_ins"))
    )


def _with_form_by_name(results_df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Add running form using per-name windows. Incomplete team frames are filled from preceding teammates."""
    athlete_window = _career_window(ATHLETE_KEY)
    member_window = _career_window(["name", *TEAM_KEY])
    lookback_df = _compute_team_lookback_sums(results_df, max(*sizes, 2) - 1)
    joined_df = results_df.join(lookback_df.hint("shuffle_hash"), "name", "left")
    joined_df = joined_df.withColumn(
        "_lead_ins", try_element_at("_lead_ins", struct(*TEAM_KEY))
    )

    athlete_columns = {
        f"wcp_last_{size}": avg("wcp").over(athlete_window.rowsBetween(1 - size, 0))
        for size in sizes
    }
    athlete_columns["wcp_last_1"] = lag("wcp", 1, 0).over(athlete_window)
    lookback_sums = col("_lead_ins")
    team_columns = {}
    for size in sizes:
        n_athlete_rows = least(row_number().over(member_window), lit(size))
        n_teammate_rows = least(size - n_athlete_rows, array_size(lookback_sums) - 1)
        total_points = F.sum("wcp").over(member_window.rowsBetween(1 - size, 0)) + get(
            lookback_sums, n_teammate_rows
        )
        team_columns[f"team_wcp_last_{size}"] = total_points / (
            n_athlete_rows + n_teammate_rows
        )
    previous_points = when(lookback_sums.isNotNull(), lag("wcp").over(member_window))
    team_columns["team_wcp_last_1"] = coalesce(
        previous_points, get(lookback_sums, 1), lit(0)
    )
    return (
        joined_df.withColumns(athlete_columns)
        .withColumns(team_columns)
        .select(*dict.fromkeys([*results_df.columns, *athlete_columns, *team_columns]))
    )


def _prior_form_columns(
    value: str, prefix: str, window: WindowSpec, sizes: Sequence[int]
) -> dict[str, Column]:
    """Return rolling means of the non-null values before each row, and the latest such value. All default to 0."""
    default, ignore_nulls = lit(None), lit(True)
    lagged_values = [
        call_function("lag", col(value), lit(offset), default, ignore_nulls).over(
            window
        )
        for offset in range(1, max(sizes) + 1)
    ]
    n_prior = count(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    points = [coalesce(lagged, lit(0)) for lagged in lagged_values]
    means = {
        f"{prefix}_last_{size}": reduce(operator.add, points[:size])
        / greatest(least(n_prior, lit(size)), lit(1))
        for size in sizes
    }
    return {**means, f"{prefix}_last_1": points[0]}


def _start_of_day_form_columns(
    window: WindowSpec, sizes: Sequence[int]
) -> dict[str, Column]:
    """Return the form and race count as of the start of each result's day. ``window`` must span a whole career."""
    prior_columns = {
        f"wcp_last_{size}": avg("wcp").over(window.rowsBetween(-size, -1))
        for size in sizes
    }
    prior_columns["wcp_last_1"] = lag("wcp").over(window)
    prior_columns["n_earlier"] = row_number().over(window).cast("long") - 1
    is_first_of_day = ~lag("date").over(window).eqNullSafe(col("date"))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        name: last(
            when(is_first_of_day, coalesce(value, lit(0))), ignorenulls=True
        ).over(cumulative_window)
        for name, value in prior_columns.items()
    }


def with_athlete_form_as_of(
    starts_df: DataFrame,
    results_df: DataFrame | None = None,
    sizes: Sequence[int] = FORM_WINDOW_SIZES,
) -> DataFrame:
    """Add ``n_earlier`` and the athlete's form to each start, using ``results_df`` rows from earlier days.

    This is an as-of join in one shuffle: starts and results are unioned into a timeline in which
    each day's starts sort before its results, and the lookback ignores other starts.

    Without ``results_df``, the starts also serve as the history and each is shuffled once. The timeline
    is then needed only if a career must be split across tasks, since the split may fall within a day.
    """
    if results_df is None:
        athlete_groups = OrderedGroups(starts_df, *_ROLLING_WINDOWS["wcp"])
        if athlete_groups.slices == 1:
            return athlete_groups.compute(
                starts_df, lambda window: _start_of_day_form_columns(window, sizes)
            )
        results_df = starts_df
    timeline_df = starts_df.withColumn("_is_result", lit(False)).unionByName(
        results_df.select(
            *ATHLETE_KEY,
            "date",
            "race_id",
            lit(True).alias("_is_result"),
            col("wcp").alias("_points"),
        ),
        allowMissingColumns=True,
    )
    order = ("date", "_is_result", "race_id")
    n_rows = timeline_df.count()
    groups = OrderedGroups(
        timeline_df.select(*ATHLETE_KEY, *order, "_points"), ATHLETE_KEY, order, n_rows
    )
    if (
        groups.slices == 1
        and (n_tasks := compute_task_count(starts_df.sparkSession, n_rows)) > 1
    ):
        timeline_df = timeline_df.repartition(n_tasks, *ATHLETE_KEY)
    form_df = groups.compute(
        timeline_df,
        lambda window: _prior_form_columns("_points", "wcp", window, sizes),
        reach=max(sizes),
        count="n_earlier",
        among=col("_is_result"),
    )
    return form_df.filter(~col("_is_result")).drop("_is_result", "_points")


def _compute_daily_team_form(
    starts_df: DataFrame, results_df: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Compute each team's form for every day on which it has starts or results.

    The window input has one row per team and day, so the number of days bounds a partition regardless of team size.
    """
    daily_df = (
        results_df.select(*_TEAM_DAY_KEY, "wcp")
        .unionByName(starts_df.select(*_TEAM_DAY_KEY), allowMissingColumns=True)
        .filter(col("country").isNotNull())
        .groupBy(*_TEAM_DAY_KEY)
        .agg(avg("wcp").alias("day_wcp"))
    )
    form_columns = _prior_form_columns(
        "day_wcp", "team_wcp", Window.partitionBy(*TEAM_KEY).orderBy("date"), sizes
    )
    return materialize(daily_df.withColumns(form_columns).drop("day_wcp"))


def _join_daily_team_form(starts_df: DataFrame, team_form_df: DataFrame) -> DataFrame:
    form_columns = team_form_df.drop(*_TEAM_DAY_KEY).columns
    return (
        starts_df.join(team_form_df, _TEAM_DAY_KEY, "left")
        .select(*starts_df.columns, *form_columns)
        .fillna(0.0, form_columns)
    )


def with_team_form_as_of(
    starts_df: DataFrame,
    results_df: DataFrame,
    sizes: Sequence[int] = FORM_WINDOW_SIZES,
) -> DataFrame:
    """Add team form to each start, computed from the team's daily mean points on earlier days."""
    return _join_daily_team_form(
        starts_df, _compute_daily_team_form(starts_df, results_df, sizes)
    )


def with_form_as_of(
    starts_df: DataFrame,
    results_df: DataFrame | None = None,
    sizes: Sequence[int] = FORM_WINDOW_SIZES,
) -> DataFrame:
    """Add athlete and team form to each start, as of the beginning of its race day.

    Without ``results_df``, the starts also serve as the history. With it, only the starters' results
    are shuffled, so a few start lists cost little more than a scan of a long history.
    """
    if results_df is None:
        results_df, history_df = starts_df, None
    else:
        athletes_df = starts_df.select(*ATHLETE_KEY).distinct()
        history_df = materialize(
            results_df.select(*HISTORY_COLUMNS).join(
                athletes_df, list(ATHLETE_KEY), "left_semi"
            )
        )
    athlete_form_df = with_athlete_form_as_of(starts_df, history_df, sizes).drop(
        "n_earlier"
    )
    return _join_daily_team_form(
        athlete_form_df, _compute_daily_team_form(starts_df, results_df, sizes)
    )


def compute_current_form(
    results_df: DataFrame, sizes: Sequence[int] = FORM_WINDOW_SIZES
) -> DataFrame:
    """Compute each athlete's form per discipline after their latest race, for use in the next one."""
    recent_df = top_n_per_group(
        results_df,
        ATHLETE_KEY,
        [desc_key("date"), desc_key("race_id")],
        max(sizes),
        "back",
    )
    recency_rank = col("back")
    form_df = recent_df.groupBy(*ATHLETE_KEY).agg(
        *(
            min_by(name, recency_rank).alias(f"last_{name}")
            for name in ("date", "race_id", "wcp")
        ),
        *(
            avg(when(recency_rank <= size, col("wcp"))).alias(f"form_{size}")
            for size in sizes
        ),
    )
    return (
        results_df.groupBy(*ATHLETE_KEY)
        .agg(count("*").alias("starts"))
        .join(form_df, list(ATHLETE_KEY))
    )
