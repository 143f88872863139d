"""Alpine racing rules as column expressions: race ids, seasons, points and start flags."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, get, lit, translate, when, year

from startgate.schemas import NATIONS

# Individual disciplines, and the race types that award points.
DISCIPLINES = ("Slalom", "Giant Slalom", "Downhill", "Super G")
RACE_TYPES = tuple(
    f"{category} {name}" for category in ("Men's", "Women's") for name in DISCIPLINES
)

# World Cup points for ranks 1 to 30.
CUP_POINTS = (
    100,
    80,
    60,
    50,
    45,
    40,
    36,
    32,
    29,
    26,
    24,
    22,
    20,
    18,
    16,
    15,
    14,
    13,
    12,
    11,
    10,
    9,
    8,
    7,
    6,
    5,
    4,
    3,
    2,
    1,
)
PODIUM_SIZE = 3
SEASON_START_MONTH = 10


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def is_training(competition_type: Column) -> Column:
    """Check whether a row belongs to a training run. A null type returns false."""
    return competition_type.eqNullSafe("Training")


def gender(race_type: Column) -> Column:
    """Derive ``men`` or ``women`` from a race type such as ``Men's Slalom``."""
    return when(race_type.contains("Men"), "men").otherwise("women")


def parse_discipline(race_type: Column) -> Column:
    """Extract the discipline from a race type, defaulting to ``Other``."""
    longest_first = sorted(DISCIPLINES, key=len, reverse=True)
    return coalesce(
        *(when(race_type.contains(name), name) for name in longest_first), lit("Other")
    )


def race_id(
    discipline: Column, gender: Column, date: Column, location: Column
) -> Column:
    """Build a race id such as ``Slalom_men_2024-01-14_Wengen``, or null if any input is null."""
    separator = lit("_")
    return concat(
        discipline,
        separator,
        gender,
        separator,
        date.cast("string"),
        separator,
        location,
    )


def build_source_key(date: Column, race_type: Column) -> Column:
    """Build a crawled race file's key, such as ``2024-03-05_Men's Slalom``, or null if either input is null."""
    return concat(date.cast("string"), lit("_"), race_type)


def season(date: Column) -> Column:
    """Return the starting year of the date's season. Seasons run from October to September."""
    return year(date) - to_flag(F.month(date) < SEASON_START_MONTH)


def age(date: Column, birthyear: Column) -> Column:
    """Return the age an athlete reaches in the calendar year of the race."""
    return year(date) - birthyear


def cup_points(rank: Column, points: Sequence[int] = CUP_POINTS) -> Column:
    """Return the points for a rank. Tied athletes each receive full points."""
    earned_points = when(rank >= 1, get(lit(list(points)), rank - 1))
    return coalesce(earned_points, lit(0))


def podium(rank: Column, size: int = PODIUM_SIZE) -> Column:
    """Return 1 if an actual or predicted rank is on the podium, otherwise 0."""
    return to_flag(rank <= size)


def own_trainer(country: Column, *setter_nations: Column) -> Column:
    """Return 1 if any course setter is from the athlete's nation, otherwise 0."""
    return to_flag(country.isin(*setter_nations))


def home_race(country: Column, host: Column) -> Column:
    """Return 1 if the athlete's nation hosts the race, otherwise 0."""
    return to_flag(country == host)


def start_time_flags(hour: Column) -> dict[str, Column]:
    """Return morning and afternoon start flags. Both are 0 for an evening start."""
    return {
        "startmorning": to_flag(hour <= 11),
        "startafternoon": to_flag(hour.between(12, 16)),
    }


def season_phase_flags(month: Column) -> dict[str, Column]:
    """Return early-season and mid-season flags. Both are 0 from March onwards."""
    return {
        "earlyseason": to_flag(month.isin(10, 11)),
        "midseason": to_flag(month.isin(12, 1, 2)),
    }


def bib_group_flags(bib: Column) -> dict[str, Column]:
    """Return flags for the two seeded bib groups, 1-20 and 21-30."""
    return {
        "top20": to_flag(bib.between(1, 20)),
        "top21_30": to_flag(bib.between(21, 30)),
    }


def nation_flags(
    country: Column, nations: Sequence[str] = NATIONS, ignore_case: bool = False
) -> dict[str, Column]:
    """One-hot encode the country by lowercase nation code. ``AUT`` matches ``aut`` only with ``ignore_case``."""
    code = (
        translate(country, ascii_uppercase, ascii_lowercase) if ignore_case else country
    )
    return {nation: to_flag(code == nation) for nation in nations}
