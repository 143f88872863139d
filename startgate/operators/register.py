"""Entity resolution for athlete names, since points and form are keyed by exact name only."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lower,
    regexp_replace,
    struct,
    trim,
    year,
)

from startgate.sources.scratch import materialize

_PERSON_KEY = ["plain_name", "gender", "birthyear"]


def normalize_name(name: Column) -> Column:
    """Lowercase a name, apply Unicode NFC normalization, and collapse and trim whitespace."""

    @arrow_udf("string")
    def normalize_nfc(names: pa.Array) -> pa.Array:
        return pa.array(
            [text and unicodedata.normalize("NFC", text) for text in names.to_pylist()],
            pa.string(),
        )

    return trim(regexp_replace(normalize_nfc(lower(name)), r"\p{IsWhite_Space}+", " "))


def build_athlete_register(results: DataFrame) -> DataFrame:
    """Return one row per exact name, gender and birth year, with the matching athlete's career totals.

    An athlete is identified by normalized name, gender and birth year. ``canonical_name`` is the spelling
    with the most starts, and ``has_namesake`` indicates whether another athlete has the same normalized name.
    """
    birthyear = (year("date") - col("age")).alias("birthyear")
    name_variants = results.groupBy("name", "gender", birthyear).agg(
        count("*").alias("starts"), F.sum("wcp").alias("wcp")
    )
    name_variants = materialize(
        name_variants.withColumn("plain_name", normalize_name(col("name")))
    )
    athletes = materialize(
        name_variants.groupBy(_PERSON_KEY).agg(
            F.min(struct(-col("starts"), "name"))["name"].alias("canonical_name"),
            count("*").alias("n_spellings"),
            F.sum("starts").alias("career_starts"),
            F.sum("wcp").alias("career_wcp"),
        )
    )
    namesakes = athletes.groupBy("plain_name").agg(
        (count("*") > 1).alias("has_namesake")
    )
    return name_variants.join(
        athletes.join(namesakes, "plain_name"), _PERSON_KEY
    ).select(
        "name",
        "gender",
        "birthyear",
        "starts",
        *athletes.drop(*_PERSON_KEY).columns,
        "has_namesake"
    )
