"""Parse raw text rows into typed results and deduplicate them by race and athlete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    month,
    nvl2,
    struct,
    when,
)

from startgate import schemas
from startgate.functions import parsing, race
from startgate.operators import flags, validation
from startgate.operators.sets import distinct_rows
from startgate.operators.windows import top_n_per_group
from startgate.sources.spread import materialize_bucketed, compute_task_count

# Whether nation flags are case-insensitive, so that ``AUT`` sets ``aut``. This is a session setting so that
# it applies consistently to every job that writes clean rows and to the start lists scored against them.
IGNORE_NATION_CASE_SETTING = "spark.startgate.nationFlags.ignoreCase"

_CLEAN_SORT_ORDER = ("season", *schemas.LINE_KEY)


def add_missing_raw_columns(df: DataFrame) -> DataFrame:
    """Add any raw columns missing from ``df`` as nulls, such as the rank in a start list."""
    existing_columns = set(df.columns)
    null_string = lit(None).cast("string")
    return df.withColumns(
        {
            name: null_string
            for name in schemas.TEXT_COLUMNS
            if name not in existing_columns
        }
    )


def parse_raw_rows(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse raw rows into the clean schema plus ``extra_columns``, excluding training runs.

    Rows are neither validated nor deduplicated.
    """
    race_kind = col("details_competition_type")
    location = col("competition_location")
    parsed_df = raw_df.filter(~race.is_training(col("competition_type"))).withColumns(
        {
            "date": parsing.parse_race_date(col("date")),
            "location": parsing.parse_venue(location),
            "gender": race.gender(race_kind),
            "discipline": race.parse_discipline(race_kind),
            "total_rank": parsing.parse_int(col("rank")),
            "start_hour": parsing.start_hour(col("start_time_1")),
            "bib_number": parsing.parse_int(col("bib")),
        }
    )
    date = col("date")
    country = col("country")
    rank = col("total_rank")
    setter_nations = col("course_setter_1_nation"), col("course_setter_2_nation")
    ignore_case = (
        raw_df.sparkSession.conf.get(IGNORE_NATION_CASE_SETTING, "false").lower()
        == "true"
    )
    return parsed_df.withColumns(
        {
            "race_id": race.race_id(
                col("discipline"), col("gender"), date, col("location")
            ),
            "wcp": race.cup_points(rank),
            "age": race.age(date, parsing.parse_int(col("birthyear"))),
            "racemonth": month(date),
            "podium": race.podium(rank),
            "own_trainer": race.own_trainer(country, *setter_nations),
            "home_race": race.home_race(country, parsing.parse_host_nation(location)),
            **race.start_time_flags(col("start_hour")),
            **race.season_phase_flags(month(date)),
            **race.bib_group_flags(col("bib_number")),
            **race.nation_flags(country, ignore_case=ignore_case),
        }
    ).select(*schemas.CLEAN.names, *extra_columns)


def _parse_and_pack_rows(accepted_df: DataFrame) -> DataFrame:
    return flags.pack_flags(with_season(parse_raw_rows(accepted_df)))


def build_sorted_clean_rows(accepted_df: DataFrame) -> DataFrame:
    """Like ``build_clean_rows`` for duplicate-free input, with range partitions small enough to sort in memory."""
    packed_df = _parse_and_pack_rows(accepted_df)
    n_tasks = compute_task_count(accepted_df.sparkSession, accepted_df.count())
    partitioned_df = (
        packed_df.repartitionByRange(n_tasks, *_CLEAN_SORT_ORDER)
        if n_tasks > 1
        else packed_df.repartitionByRange(*_CLEAN_SORT_ORDER)
    )
    return flags.unpack_flags(partitioned_df).drop("season")


def build_clean_rows(accepted_df: DataFrame) -> DataFrame:
    """Build the clean table from the distinct rows of accepted files, excluding training runs.

    The output is range-partitioned by season, file and line to match the table's storage order.
    """
    return flags.unpack_flags(
        distinct_rows(_parse_and_pack_rows(accepted_df), _CLEAN_SORT_ORDER)
    ).drop("season")


def deduplicate(clean_df: DataFrame, by_name: bool = False) -> DataFrame:
    """Keep one row per race and athlete, choosing the lowest ``source_id``, then ``row_pos``.

    With ``by_name``, each partition is sorted by name and race, close to the order that form features need.
    """
    keys = ("name", "race_id") if by_name else schemas.RESULT_KEY
    return top_n_per_group(clean_df, keys, schemas.LINE_KEY, 1, in_key_order=by_name)


def with_season(results_df: DataFrame) -> DataFrame:
    """Add a ``season`` column derived from each row's date."""
    return results_df.withColumn("season", race.season(col("date")))


def materialize_results(clean_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate results and materialize ``columns``, which may include ``season``, bucketed by name."""
    has_flags = set(schemas.FLAGS) <= set(columns)
    stored_columns = (
        [
            *(name for name in columns if name not in schemas.FLAGS),
            *flags.PACKED_COLUMNS,
        ]
        if has_flags
        else columns
    )
    # race_id is derivable from four other columns, so shuffle it only where it differs from the derived value.
    derived_id = race.race_id(*map(col, ("discipline", "gender", "date", "location")))
    compact_df = clean_df.withColumn(
        "race_id", when(~derived_id.eqNullSafe(col("race_id")), struct("race_id"))
    )

    def restore_ids_and_deduplicate(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "race_id", nvl2("race_id", col("race_id.race_id"), derived_id)
        )
        return with_season(deduplicate(df, by_name=True)).select(*stored_columns)

    stored_df = materialize_bucketed(
        flags.pack_flags(compact_df) if has_flags else compact_df,
        "name",
        restore_ids_and_deduplicate,
    )
    return flags.unpack_flags(stored_df).select(*columns) if has_flags else stored_df


def build_results(raw_df: DataFrame, rejected_df: DataFrame | None = None) -> DataFrame:
    """Validate, parse and deduplicate raw rows, and add the season. Every report builds on this output.

    A single shuffle removes both duplicate raw rows and other duplicates of a result.
    """
    return with_season(
        deduplicate(
            parse_raw_rows(validation.filter_accepted_rows(raw_df, rejected_df))
        )
    )


def find_duplicate_results(clean_df: DataFrame) -> DataFrame:
    """Find results stored more than once, reporting which copy is kept and how the copies differ.

    Each source line counts once, even if it is duplicated in ``clean_df``.
    """
    lines_df = distinct_rows(
        clean_df.select(*schemas.RESULT_KEY, *schemas.LINE_KEY, "total_rank", "wcp")
    )
    first_copy = F.min(struct(*schemas.LINE_KEY, "wcp"))
    rank = coalesce("total_rank", lit(-1))
    summary_df = lines_df.groupBy(*schemas.RESULT_KEY).agg(
        count("*").alias("n_copies"),
        count_distinct("source_id").alias("n_files"),
        first_copy["source_id"].alias("kept_source_id"),
        first_copy["wcp"].alias("kept_wcp"),
        F.min("wcp").alias("min_wcp"),
        F.max("wcp").alias("max_wcp"),
        (F.min(rank) != F.max(rank)).alias("ranks_differ"),
    )
    return summary_df.filter(col("n_copies") > 1)


def case_insensitive_nation_flags(results_df: DataFrame) -> DataFrame:
    """Compute case-insensitive nation flags and mark the rows that exact matching misses."""
    nation_flags = race.nation_flags(col("country"), ignore_case=True)
    missed_by_exact = greatest(*nation_flags.values()) > greatest(*schemas.NATIONS)
    return results_df.withColumns(
        {**nation_flags, "missed_by_exact": missed_by_exact}
    ).select(*schemas.RESULT_KEY, "country", *schemas.NATIONS, "missed_by_exact")
