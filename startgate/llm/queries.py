"""Predefined queries that run the corpus operators over full tables in a data directory.

When an operator's output is as large as the corpus, the query returns per-row digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    isnull,
    length,
    raise_error,
    regexp_replace,
    sha2,
    size,
    substring_index,
    trim,
    when,
)

from startgate.llm import (
    archive_reader,
    archive_writer,
    bpe,
    decontamination,
    hamming,
    language,
    urls,
)
from startgate.llm.near_duplicates import find_near_duplicates
from startgate.llm.passages import remove_repeated_passages
from startgate.llm.pseudonyms import pseudonymise
from startgate.llm.tables import store, tune_session
from startgate.sources.inputs import input_location
from startgate.sources.scratch import create_scratch_dir

KEY_SETTING = "spark.startgate.pseudonyms.secret"
# For demo runs only: this key is public, so anyone can reverse the pseudonyms it produces.
DEMO_KEY = "startgate trial key"

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)
QUERY_SAMPLE_INTERVAL = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Tune the session and read ``documents``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations``."""
    tune_session(spark)
    return spark.read.parquet(input_location(data_dir, name))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key configured in ``spark.startgate.pseudonyms.secret``, falling back to the demo key."""
    return spark.conf.get(KEY_SETTING, DEMO_KEY)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeats of earlier documents, and a digest of the rest."""
    result = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return result.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text, "kept")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter are ``held_out`` from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.LanguageModel.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth id, find the ten nearest embeddings by Hamming distance between their sign bits."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        "vec_id", hamming.binarize_by_sign(col("embedding")).alias("code")
    )
    return hamming.find_nearest_codes(
        codes, codes.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's ``packed_ids`` and token count, with digests of the ids and the decoded text."""
    packed_ids = col("packed_ids")
    return (
        bpe.Tokenizer(docs.sparkSession)
        .round_trip(docs)
        .select(
            "doc_id",
            (length(packed_ids) / 4).cast("long").alias("n_tokens"),
            _sha256(packed_ids, "ids"),
            _sha256(col("decoded"), "decoded"),
            packed_ids,
        )
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return encode_and_decode(read_corpus_table(spark, data_dir, "documents")).drop(
        "packed_ids"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, segmenting host names with word counts from the pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return urls.classify_urls(pages, URL_RULES, urls.count_visible_words(pages))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching the benchmark, with a count and digest of the item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ","), "items"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to ZIP packages with deduplicated payloads, then read back and summarise every record."""
    packages = archive_writer.write_packages(
        read_corpus_table(spark, data_dir, "pages"), create_scratch_dir(spark)
    )
    records = archive_reader.read_records(archive_reader.read_index(packages))
    record_metadata = store(
        records.select(
            "page_id",
            length("payload").cast("long").alias("payload_bytes"),
            substring_index("payload_digest", ":", -1).alias("payload_digest"),
            when(isnull("error"), col("record_type"))
            .otherwise(raise_error(col("error")))
            .alias("record_type"),
            "record_id",
            "refers_to",
        )
    )
    return archive_reader.resolve_revisits(
        record_metadata, "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("response_page_id").alias("refers_to"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, and a flag for whether the text ``changed``."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", col("text").alias("original")
    )
    changed = ~col("text").eqNullSafe(col("original"))
    return pseudonymise(docs, get_pseudonym_key(spark)).select(
        "doc_id", "text", changed.alias("changed")
    )


def _sha256(value: Column, name: str) -> Column:
    return sha2(value, 256).alias(f"{name}_sha256")
