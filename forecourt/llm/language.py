"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import logging
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from forecourt.llm.arrays import (
    HASH_MULTIPLIER,
    iter_chunks,
    folded_code_points,
    concat_ranges,
)
from forecourt.operators.sizing import ensure_min_parallelism

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_CHUNK_CHARACTERS = 1 << 16
# The matrix is collected and broadcast, so reject anything over 256 MB (4 bytes per cell).
_MAX_MATRIX_CELLS = 1 << 26
# Reserved bucket in which tasks report their document counts.
_DOC_COUNT_BUCKET = -1


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets.

    Hashing is case-insensitive and treats all non-letters as the same boundary marker. N-grams
    with no letters map to bucket 0, which has zero weight.
    """

    longest: int = 4
    bits: int = 18

    def sparse_rows(
        self, texts: Iterable[str | None]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of the document-by-bucket matrix in CSR format: rows, row starts and buckets.

        A long text is split across several rows, which must be summed.
        """
        padded = (f" {text or ''}{' ' * (self.longest - 1)}" for text in texts)
        for chunk in iter_chunks(padded, self.longest, _CHUNK_CHARACTERS):
            codes = folded_code_points(
                chunk.content + " " * self.longest, _is_letter_or_mark
            )
            overlap = np.full(len(chunk.ends), self.longest - 1)
            overlap_indices = concat_ranges(chunk.ends - overlap, overlap)
            hashes = np.zeros(len(chunk.content), np.uint64)
            for offset in range(self.longest):
                hashes += codes[offset : offset + len(hashes)] * np.uint64(
                    2 * offset + 1
                )
                hashes *= HASH_MULTIPLIER
                buckets = (hashes >> np.uint64(64 - self.bits)).view(np.int64)
                buckets[overlap_indices] = 0
                yield chunk.rows, chunk.starts, buckets


def _is_letter_or_mark(char: str) -> bool:
    return unicodedata.category(char)[0] in "LM"


@dataclass(frozen=True)
class LanguageModel:
    """The languages in code point order, their log priors, and a language-by-bucket matrix of log-probabilities."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``text`` and ``lang``, including duplicates.

    Counts are pre-aggregated per task, and at most one row per language and bucket is collected. Each
    language's distribution is interpolated with the uniform distribution, weighted by ``smoothing``, so
    unseen n-grams favour no language, regardless of its training data size. Input with no labelled rows
    produces a model with no languages.
    """
    examples = labelled_docs.select("text", "lang").dropna()
    n_buckets = 1 << hasher.bits
    max_languages = _MAX_MATRIX_CELLS // n_buckets
    languages = sorted(
        row.lang
        for row in examples.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need a hasher with fewer than {hasher.bits} bits"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                rows = np.flatnonzero(pc.equal(batch["lang"], language)).tolist()
                counts[language][_DOC_COUNT_BUCKET] += len(rows)
                for _, _, buckets in hasher.sparse_rows(
                    batch["text"][row].as_py() for row in rows
                ):
                    np.add.at(counts[language], buckets, 1)
        for language, bucket_counts in counts.items():
            nonzero_buckets = np.flatnonzero(bucket_counts)
            cells = languages.index(language) * len(bucket_counts) + nonzero_buckets
            yield pa.record_batch(
                {"cell": cells, "count": bucket_counts[nonzero_buckets]}
            )

    partial_counts = ensure_min_parallelism(examples).mapInArrow(
        count_ngrams, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), n_buckets + 1))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    doc_counts = counts[:, _DOC_COUNT_BUCKET]
    ngram_counts = counts[:, :n_buckets]
    ngram_counts[:, 0] = 0
    frequencies = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(
        (1 - smoothing) * frequencies + smoothing / n_buckets
    ).astype(np.float32)
    log_probabilities[:, 0] = 0
    return LanguageModel(
        hasher,
        languages,
        np.log(doc_counts / max(doc_counts.sum(), 1)),
        log_probabilities,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    Predictions depend only on the text, so rows without an ID are also scored and duplicates get the
    same result. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    model has no languages. Ties go to the first language in code point order.
    """
    hasher = model.hasher
    languages = model.languages
    log_priors = model.log_priors
    if not languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    @arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.zeros((len(languages), len(texts)))
        for rows, starts, buckets in hasher.sparse_rows(text.as_py() for text in texts):
            for sums, weights in zip(
                log_likelihoods, broadcast_weights.value, strict=True
            ):
                np.add.at(
                    sums,
                    rows,
                    np.add.reduceat(weights.take(buckets), starts, dtype=np.float64),
                )
        # Scale down the log-likelihoods: each character is counted once per n-gram length, not independently.
        logits = log_likelihoods / hasher.longest + log_priors[:, None]
        scores = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        predicted_languages = pa.array(languages).take(logits.argmax(axis=0))
        return pa.StructArray.from_arrays(
            [predicted_languages, scores], ["language", "score"]
        )

    prediction = predict_language("text")
    has_letter = _has_letter()
    return ensure_min_parallelism(docs).withColumns(
        {
            "lang_pred": when(has_letter, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letter, prediction["score"]).otherwise(0.0),
        }
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep the rows, unchanged, for which :func:`identify_language` predicts a language with at least ``min_score``.

    A model with no languages cannot score texts, so in that case log a warning and keep all that contain a letter.
    """
    if not model.languages:
        log.warning(
            "The model has learned no language, so only texts without a letter are rejected"
        )
        return docs.filter(_has_letter())
    scored = identify_language(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")
