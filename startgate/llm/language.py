"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled texts. At inference, each text is split into
consecutive segments and every byte is classified. A text's probabilities are the mean over its bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from startgate.llm import gru
from startgate.llm.arrays import expand_ranges, lengths_to_offsets, to_bytes_and_offsets

UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_LANGUAGES = 500
# A byte's context is limited to its segment, in both training and inference.
SEGMENT_BYTES = 128
# Sized so that the hidden states for one time step fit in the CPU cache.
_SEGMENT_BATCH_SIZE = 512
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class Training:
    """Sampling settings and hyperparameters for training.

    The sample takes one excerpt of up to ``excerpt_chars`` per text, from at most ``docs_per_language``
    texts per language and ``max_docs`` in total. Texts and excerpts are selected by hash.
    """

    docs_per_language: int = 1_000
    max_docs: int = 20_000
    excerpt_chars: int = 1_024
    hidden: int = 12
    embedded: int = 7
    steps: int = 240
    batch_segments: int = 32
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each label. Both are empty if there was no training data."""

    languages: tuple[str, ...]
    network: gru.Network | None

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, config: Training = Training()
    ) -> "LanguageModel":
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``. Other columns are ignored."""
        sample = sorted(_sample_excerpts(labelled_docs, config))
        if not sample:
            return cls((), None)
        languages, counts = np.unique(
            np.array([row.lang for row in sample], object), return_counts=True
        )
        rng = np.random.default_rng(config.seed)
        network = gru.Network.random(
            len(languages), config.hidden, config.embedded, rng
        )
        batches = _training_batches(
            [row.excerpt for row in sample], counts, config.batch_segments, rng
        )
        learning_rates = np.linspace(
            config.learning_rate, 0, config.steps, endpoint=False
        ).tolist()
        return cls(tuple(languages), gru.train(network, batches, learning_rates))

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and its probability, ``score``.

        The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
        is untrained. Ties are broken by language name.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
            probabilities = np.zeros((len(texts), 1 + len(self.languages)))
            if self.languages:
                probabilities[np.asarray(has_letter), 1:] = self.probabilities(
                    texts.filter(has_letter)
                )
            labels = pa.array([UNDETERMINED, *self.languages]).take(
                probabilities.argmax(axis=1)
            )
            return pa.StructArray.from_arrays(
                [labels, probabilities.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
            )

        return predict_language(text.cast("string"))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with shape (text, language), averaged over all bytes of each text."""
        data, offsets = to_bytes_and_offsets(texts)
        data = np.frombuffer(data, np.uint8)
        sizes = np.diff(offsets)
        # Split each text evenly to avoid a short trailing segment with too little context.
        n_segments = -(-sizes // SEGMENT_BYTES)
        rows, segment_indices = expand_ranges(np.zeros_like(sizes), n_segments)
        starts = offsets[rows] + segment_indices * sizes[rows] // n_segments[rows]
        lengths = np.diff(starts, append=len(data))
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(rows), _SEGMENT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SEGMENT_BATCH_SIZE)
            byte_probs = gru.predict_label_probabilities(
                self.network, gru.Segments.cut(data, starts[batch], lengths[batch])
            )
            np.add.at(totals, rows[batch], byte_probs.sum(axis=0).T)
        return totals / np.maximum(sizes, 1)[:, None]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns based only on ``text``, overwriting them if they already exist."""
    prediction = model.predict(col("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose text contains a letter and whose top language scores at least ``min_score``.

    Rows are returned unchanged. An untrained model cannot score texts, so only the letter check applies.
    """
    with_letters = docs.filter(col("text").rlike(_LETTER))
    return (
        with_letters.filter(model.predict(col("text"))["score"] >= min_score)
        if model.languages
        else with_letters
    )


def _sample_excerpts(labelled_docs: DataFrame, config: Training) -> list[Row]:
    """Collect excerpts from the distinct texts with the lowest hashes in each language.

    Each language is first downsampled to about twice the target count, which bounds the rows it sends to a task.
    """
    lang, text_hash = col("lang"), col("draw")
    valid_docs = labelled_docs.filter(
        lang.isNotNull() & col("text").rlike(_LETTER)
    ).select(
        lang.cast("string"),
        "text",
        shiftrightunsigned(xxhash64("text", lit(config.seed)), 1).alias("draw"),
    )
    counts = (
        valid_docs.groupBy(lang)
        .agg(approx_count_distinct(text_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"A model tells at most {MAX_LANGUAGES} languages apart")
    if not counts:
        return []
    fractions = [
        (name, 2 * config.docs_per_language / n_texts) for name, n_texts in counts
    ]
    n_starts = greatest(length("text") - config.excerpt_chars + 1, lit(1))
    excerpt = substring(
        "text", (text_hash % n_starts + 1).cast("int"), config.excerpt_chars
    )
    return (
        valid_docs.filter(
            text_hash / 2.0**63
            < create_map(*(lit(item) for pair in fractions for item in pair))[lang]
        )
        .select(lang, text_hash, excerpt.cast("binary").alias("excerpt"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy(lang).orderBy(text_hash))
        )
        .filter(col("place") <= config.docs_per_language)
        .orderBy("place", text_hash, lang)
        .limit(config.max_docs)
        .select(lang, "excerpt")
        .collect()
    )


def _training_batches(
    excerpts: list[bytes], counts: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[gru.Segments, np.ndarray]]:
    """Yield batches of random segments, sampling languages uniformly. ``excerpts`` must be sorted by language."""
    data = np.frombuffer(b"".join(excerpts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in excerpts])
    sizes = np.diff(offsets)
    language_offsets = lengths_to_offsets(counts)
    while True:
        labels = rng.integers(len(counts), size=batch_size)
        indices = language_offsets[labels] + rng.integers(counts[labels])
        # Truncate about a third of the segments so the model also learns to classify short texts.
        lengths = np.minimum(
            rng.integers(4, 3 * SEGMENT_BYTES, batch_size).clip(max=SEGMENT_BYTES),
            sizes[indices],
        )
        yield gru.Segments.cut(
            data, offsets[indices] + rng.integers(sizes[indices] - lengths + 1), lengths
        ), labels
