"""URL filtering with explicit rules, falling back to naive Bayes over host and path tokens.

Host names often concatenate words, as in ``freecasinobonus``. They are segmented with a unigram
language model and the Viterbi algorithm, so the classifier generalizes to unseen hosts. Word counts
and token weights are kept as DataFrames and joined, so neither has to fit in memory.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    flatten,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)

from startgate.llm.arrays import split_batches_by_bytes
from startgate.llm.expressions import case_when
from startgate.llm.tables import or_empty, store
from startgate.llm.words import PUNCTUATION, Words

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LETTERS = 24

# A DNS label has at most 63 characters. Longer runs of letters are split into chunks of that size.
_NAME = "[a-z]{1,63}"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*>)|&#?\w+;"
_BATCH_BYTES = 4 << 20


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Multinomial naive Bayes model: the prior log odds of ``block`` and a ``weight`` per ``token``."""

    prior: float
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "UrlModel":
        """Fit with add-one smoothing on rows of ``tokens`` and their ``n_blocked`` and ``n_allowed`` URL counts."""
        sums = [
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_blocked", "n_allowed")
        ]
        examples = examples.filter(col("n_blocked") + col("n_allowed") > 0)
        counts = store(
            examples.withColumn("token", explode("tokens")).groupBy("token").agg(*sums)
        )
        blocked_urls, allowed_urls = examples.agg(*sums).first()
        vocab_size, blocked_tokens, allowed_tokens = counts.agg(
            F.count("*"), *sums
        ).first()
        blocked_likelihood = (col("n_blocked") + 1) / (blocked_tokens + vocab_size)
        allowed_likelihood = (col("n_allowed") + 1) / (allowed_tokens + vocab_size)
        weights = counts.select(
            "token", log(blocked_likelihood / allowed_likelihood).alias("weight")
        )
        return cls(math.log((blocked_urls + 1) / (allowed_urls + 1)), weights)

    def score(self, df: DataFrame, *keys: str) -> DataFrame:
        """Compute the ``log_odds`` of ``block`` from each key's ``tokens``. Out-of-vocabulary tokens are ignored."""
        weighted = df.select(*keys, explode_outer("tokens").alias("token")).join(
            self.weights, "token", "left"
        )
        # Decimal sums are order-independent, so the verdict does not depend on the query plan.
        weight_sum = F.sum(col("weight").cast("decimal(18, 12)")).cast("double")
        return weighted.groupBy(*keys).agg(
            (coalesce(weight_sum, lit(0.0)) + self.prior).alias("log_odds")
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], word_counts: DataFrame
) -> DataFrame:
    """Classify each ``url`` by rule or, if none matches, with a model trained on the rule-labeled URLs.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` or null, ``verdict``, ``host_words``
    and the model's ``log_odds`` of block. Block takes precedence between rules of equal length. A null URL
    or one without ``://`` has an empty host and path, and gets the majority verdict of the rule-labeled URLs.
    Log odds of zero resolve to allow. ``word_counts`` must have ``word`` and ``count``. Other columns are ignored.
    """
    host, path = parse_host_and_path(col("url"))
    urls = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumns(
            {
                "ruling": _match_longest_rule(rules),
                "path_words": _tokenize_path(col("path")),
            }
        )
        .select("*", "ruling.*")
    )
    # URLs that differ only in the numbers in their paths share a pattern, which is tokenized and scored once.
    pattern_keys = ["host", "path_words"]
    verdict = col("verdict")
    patterns = store(
        urls.groupBy(pattern_keys).agg(
            count_if(verdict == BLOCK).alias("n_blocked"),
            count_if(verdict == ALLOW).alias("n_allowed"),
        )
    )
    hosts = store(segment_hosts(patterns, word_counts))
    tokens = concat("host_words", regexp_extract_all("path_words", lit("/[^/]+"), 0))
    tokenized = store(patterns.join(hosts, "host").withColumn("tokens", tokens))
    scores = store(
        UrlModel.fit(tokenized).score(tokenized, *pattern_keys, "host_words")
    )
    prediction = when(col("log_odds") > 0, BLOCK).otherwise(ALLOW)
    return urls.join(scores, pattern_keys).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce(verdict, prediction).alias("verdict"),
        "host_words",
        "log_odds",
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if there is no match."""
    host, path = (
        regexp_extract(or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def count_visible_words(pages: DataFrame) -> DataFrame:
    """Count each ``word`` in ``html`` after stripping markup, keeping only words that could appear in a host name."""
    texts = pages.select(regexp_replace("html", _MARKUP, " ").alias("text"))
    counts = texts.mapInArrow(_count_words, "word binary, count long").withColumn(
        "word", col("word").cast("string")
    )
    valid_counts = counts.filter(
        col("word").rlike(f"^[a-z]{{1,{MAX_WORD_LETTERS}}}\\z")
    )
    return valid_counts.groupBy("word").agg(F.sum("count").alias("count"))


def segment_hosts(hosts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment the runs of letters in each distinct ``host`` into the most likely ``host_words``."""
    word_counts = store(word_counts.select("word", "count"))
    total = word_counts.agg(F.sum("count")).first()[0] or 0
    letter_runs = regexp_extract_all("host", lit(_NAME), 0)
    names = (
        hosts.select("host")
        .distinct()
        .select("host", posexplode_outer(letter_runs).alias("place", "name"))
    )

    name = col("name")
    substrings = flatten(
        transform(
            sequence(lit(1), F.length(name)),
            lambda start: transform(
                sequence(lit(1), lit(MAX_WORD_LETTERS)),
                lambda length: substring(name, start, length),
            ),
        )
    )
    candidates = (
        names.select("name")
        .dropna()
        .distinct()
        .withColumn("word", explode(array_distinct(substrings)))
        .join(word_counts, "word")
        .groupBy("name")
        .agg(collect_list("word").alias("words"), collect_list("count").alias("counts"))
    )

    @arrow_udf("array<string>")
    def segment_names(batch: pa.Array, words: pa.Array, counts: pa.Array) -> pa.Array:
        rows = zip(batch.to_pylist(), words.to_pylist(), counts.to_pylist())
        return pa.array(
            [viterbi_segment(text, dict(zip(*vocab)), total) for text, *vocab in rows],
            pa.list_(pa.string()),
        )

    segmented = store(
        candidates.select(
            "name", segment_names("name", "words", "counts").alias("words")
        )
    )
    words = coalesce("words", array_compact(array(name))).alias("words")
    ordered = sort_array(collect_list(struct("place", words)))
    return (
        names.join(segmented, "name", "left")
        .groupBy("host")
        .agg(flatten(ordered["words"]).alias("host_words"))
    )


def viterbi_segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Return the segmentation of ``name`` that maximizes the product of word probabilities (Viterbi algorithm)."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end], counts, total), start)
                for start in range(end)
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def word_cost(word: str, counts: dict[str, int], total: int) -> float:
    """Return a word's negative log probability. Unseen words are penalized by a factor of 10 per letter."""
    count = counts.get(word)
    return math.log(total + 1) - (
        math.log(count) if count else -len(word) * math.log(10)
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct with the ``rule`` and ``verdict`` of the longest rule matching ``host`` and ``path``."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must allow or block, not {', '.join(sorted(invalid_verdicts))}"
        )
    dotted_host = concat(lit("."), "host")
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    cases = [
        (
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return case_when(cases, no_match) if cases else no_match


def _tokenize_path(path: Column) -> Column:
    """Normalize a path to lowercase, slash-prefixed tokens, replacing every number with 0."""
    return regexp_replace(
        regexp_replace(lower(path), r"\d+", "/0/"), r"[^\p{L}0]+", "/"
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        words = Words.of(batch["text"], PUNCTUATION, lower=True)
        yield pa.record_batch(
            {
                "word": words.vocabulary.cast(pa.binary()),
                "count": np.bincount(words.ids),
            }
        )
