"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.llm.batches import (
    SLICE_SIZE,
    annotate,
    segment_sums,
    run_starts,
    iter_slices,
    text_or_empty,
)
from orgweave.llm.words import code_points

UNDETERMINED = "und"
# Size limit for the broadcast matrix: 256 languages at the default number of buckets.
MAX_MATRIX_BYTES = 256 * 1024 * 1024
# A task flushes its partial counts once they exceed this much memory.
COUNT_BUFFER_BYTES = 64 * 1024 * 1024
# Sentinel bucket for rows that hold a language's document count.
DOC_COUNT_BUCKET = -1
# A text matches a language if more than this fraction of its n-grams are typical of it, i.e. more probable than under a
# uniform distribution. The language's letters alone give 25%, and the spaces and punctuation of any text about 5%.
MIN_TYPICAL_SHARE = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: the sorted languages, their log priors, and a row of n-gram log-probabilities for each."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int


def fit(
    labelled: DataFrame,
    longest_gram: int = 4,
    bucket_bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the lowercased n-gram counts of each full `text`, using `lang` as the label.

    Rows with a null `lang` or no letters are skipped, and duplicate rows are counted each time. If no rows are usable,
    the model has no languages. Raises ValueError if there are too many languages to fit in `MAX_MATRIX_BYTES`.
    """
    labelled = labelled.select(
        text_or_empty().alias("text"), F.col("lang").cast("string")
    ).dropna()
    max_languages = MAX_MATRIX_BYTES // (4 << bucket_bits)
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"{bucket_bits} bucket bits allow for {max_languages} languages; use fewer bits"
        )
    count_partition = partial(_count_ngrams, longest_gram, bucket_bits)
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, bucket long, count long"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    rows = (
        totals.groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "count")))
        .toArrow()
        .sort_by("lang")
    )

    doc_counts = np.zeros(len(rows))
    matrix = np.zeros((len(rows), 1 << bucket_bits), np.float32)
    for index, entries in enumerate(rows[1]):
        counts = np.zeros((1 << bucket_bits) + 1)
        counts[entries.values.field("bucket").to_numpy()] = entries.values.field(
            "count"
        ).to_numpy()
        doc_counts[index], smoothed = (
            counts[DOC_COUNT_BUCKET],
            counts[:DOC_COUNT_BUCKET] + smoothing,
        )
        matrix[index] = np.log(smoothed / smoothed.sum())
    return LanguageModel(
        rows["lang"].to_pylist(),
        np.log(doc_counts / doc_counts.sum()),
        matrix,
        longest_gram,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full text, and `lang_score`, its posterior probability.

    The posterior is normalised over the training languages only, so it is near 1 even for text in an unseen language.
    `lang_known` therefore flags whether enough of the text's n-grams are typical of the predicted language. It is false
    for a sentence in an unseen script, but true for an unseen language that shares a training language's alphabet.

    Only `text` is read. The result is `und`, 0 and false if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. Rows are scored independently, so duplicate rows and null ids
    are preserved, as are all columns other than the three outputs. Empty input returns an empty DataFrame.
    """
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    predict = partial(_predict, model.languages, model.log_priors, model.longest_gram)
    output_schema = "lang_pred string, lang_score double, lang_known boolean"
    return annotate(
        docs,
        [text_or_empty()],
        output_schema,
        lambda: partial(predict, broadcast_matrix.value),
    )


def ngram_counts(
    texts: Sequence[str], longest_gram: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield CSR matrices (row offsets, buckets, counts), with one row per text, that sum to the full n-gram counts."""
    codes, offsets = code_points([text.lower() for text in texts])
    key_type = np.uint32 if (len(texts) + 1) << bucket_bits < 2**32 else np.uint64
    row_keys = np.arange(len(texts) + 1, dtype=key_type) << bucket_bits
    for start in range(0, len(codes), 2 * SLICE_SIZE):
        window = codes[start : start + 2 * SLICE_SIZE + longest_gram - 1]
        rows = np.repeat(
            row_keys[:-1], np.diff(np.clip(offsets - start, 0, len(window)))
        )
        hashes = np.ones(min(len(window), 2 * SLICE_SIZE), np.uint32)
        keys = []
        for last_pos in range(min(longest_gram, len(window))):
            count = min(len(hashes), len(window) - last_pos)
            hashes = (
                (hashes ^ (hashes >> 15))[:count] + window[last_pos : last_pos + count]
            ) * np.uint32(0x9E3779B1)
            within_one_text = rows[:count] == rows[last_pos : last_pos + count]
            keys.append(
                (rows[:count] | (hashes >> (32 - bucket_bits)))[within_one_text]
            )
        keys = np.sort(np.concatenate(keys))
        key_starts = run_starts(keys)
        unique_keys = keys[key_starts]
        buckets = (unique_keys & ((1 << bucket_bits) - 1)).astype(np.intp)
        yield np.searchsorted(unique_keys, row_keys), buckets, np.diff(
            key_starts, append=len(keys)
        )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _count_ngrams(
    longest_gram: int, bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << bucket_bits, np.int64))
    doc_counts = Counter()

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            lang, counts = totals.popitem()
            nonzero = np.flatnonzero(counts)
            columns = [
                np.append(nonzero, DOC_COUNT_BUCKET),
                np.append(counts[nonzero], doc_counts.pop(lang)),
            ]
            yield pa.record_batch(
                [pa.repeat(lang, len(nonzero) + 1), *columns],
                ["lang", "bucket", "count"],
            )

    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            by_language = defaultdict(list)
            for text, lang in zip(
                batch["text"][chunk].to_pylist(),
                batch["lang"][chunk].to_pylist(),
                strict=True,
            ):
                if _has_letter(text):
                    by_language[lang].append(text)
            for lang, texts in by_language.items():
                doc_counts[lang] += len(texts)
                for _, buckets, counts in ngram_counts(
                    texts, longest_gram, bucket_bits
                ):
                    np.add.at(totals[lang], buckets, counts)
                if len(totals) * (8 << bucket_bits) > COUNT_BUFFER_BYTES:
                    yield from flush()
    yield from flush()


def _predict(
    languages: list[str],
    log_priors: np.ndarray,
    longest_gram: int,
    matrix: np.ndarray,
    texts: pa.Array,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    texts = texts.to_pylist()
    if not languages:
        return (
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            np.zeros(len(texts), bool),
        )
    log_joint = np.tile(log_priors, (len(texts), 1))
    uniform_log_prob = -math.log(matrix.shape[1])
    typical_counts = np.zeros_like(log_joint)
    total_counts = np.zeros(len(texts))
    for offsets, buckets, counts in ngram_counts(
        texts, longest_gram, matrix.shape[1].bit_length() - 1
    ):
        total_counts += segment_sums(counts, offsets)
        counts = counts.astype(np.float32)
        for index, log_probabilities in enumerate(matrix):
            ngram_log_probs = log_probabilities.take(buckets)
            log_joint[:, index] += segment_sums(ngram_log_probs * counts, offsets)
            typical_counts[:, index] += segment_sums(
                (ngram_log_probs > uniform_log_prob) * counts, offsets
            )
    posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    best = log_joint.argmax(axis=1)
    has_letter = np.array([_has_letter(text) for text in texts])
    is_known = has_letter & (
        typical_counts[np.arange(len(texts)), best] > MIN_TYPICAL_SHARE * total_counts
    )
    return (
        np.where(has_letter, np.array(languages)[best], UNDETERMINED).tolist(),
        posteriors * has_letter,
        is_known,
    )
