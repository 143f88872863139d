"""Corpus pipeline: language filtering, deduplication, decontamination, pseudonymisation and tokenisation.

Each stage takes a session, the previous stage's output and the data directory. Its output is
materialised as Parquet, so losing an executor recomputes at most part of one stage.
All stages except the last preserve the input columns and accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from startgate.llm import (
    decontamination,
    language,
    near_duplicates,
    pseudonyms,
    queries,
)
from startgate.llm.tables import store, tune_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no single language learned from ``lang``.

    If no row has a ``lang`` label, every text containing a letter is kept. Duplicate rows are
    either all kept or all dropped.
    """
    tune_session(spark)
    return language.drop_unidentified(docs, language.LanguageModel.fit(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the least id, of each group of near duplicates. Wordless texts and null ids stay."""
    tune_session(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a window of text from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pseudonymise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in each text, preserving nulls. Adjust ``n_chars``, if present, by the change in length."""
    key = queries.get_pseudonym_key(spark)
    if "n_chars" not in docs.columns:
        return pseudonyms.pseudonymise(docs, key)
    n_chars = col("n_chars")
    text_length = coalesce(length("text"), lit(0))
    pseudonymised_df = pseudonyms.pseudonymise(
        docs.withColumn("n_chars", n_chars - text_length), key
    )
    return pseudonymised_df.withColumn("n_chars", n_chars + text_length)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids (none for null text) with digests of the ids and the decoded text."""
    tune_session(spark)
    return queries.encode_and_decode(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", pseudonymise_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
