"""Heuristic labelling functions that vote on text quality, and the surface features they use.

The functions are language-agnostic and may be noisy: they overlap, and `quality` learns how reliable each one is.
"""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from orgweave.llm.batches import mix64, segment_sums
from orgweave.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    code_points,
    map_characters,
    shingle_hashes,
)

GOOD, ABSTAIN, BAD = 1, 0, -1
SPACE, LOWER, UPPER, DIGIT, STOP, EXCLAMATION, PAUSE, SYMBOL = range(8)
# Ratios are smoothed as if each text had this many extra words, so that very short texts don't trigger a vote.
SMOOTHING_WORDS = 4


def character_kind(character: str) -> int:
    category = unicodedata.category(character)
    if character in " \t\n\v\f\r":
        return SPACE
    if category[0] in "LMN":
        return DIGIT if category[0] == "N" else UPPER if category == "Lu" else LOWER
    if character in ".?!。？！।":
        return EXCLAMATION if character in "!！" else STOP
    return PAUSE if category[0] in "PZ" and character not in "#%&*/@\\_•" else SYMBOL


class SurfaceFeatures:
    """Word-level surface features for a batch of texts. Words are split on ASCII whitespace."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = Words(texts, WHITESPACE_SPLIT_TABLE)
        self.hashes, self.owners = self.words.hashes(), self.words.owners()
        codes, self._character_offsets = code_points([text.decode() for text in texts])
        self._kinds = map_characters(codes, character_kind, np.uint8)
        boundaries = np.flatnonzero(np.diff(self._kinds != SPACE)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        self.lengths = ends - starts
        self.first, self.last = self._kinds[starts], self._kinds[ends - 1]
        self.second, self.next_to_last = self._kinds[starts + 1], self._kinds[ends - 2]

        salted_hashes = self.hashes + mix64(self.owners)
        self.stuttered = np.zeros(len(salted_hashes), bool)
        self.stuttered[1:] = salted_hashes[1:] == salted_hashes[:-1]
        # Whether a word ends a trigram that already occurred in the same text.
        self.echoed = np.arange(len(salted_hashes)) >= 2
        self.echoed[
            np.unique(shingle_hashes(salted_hashes, 3), return_index=True)[1] + 2
        ] = False
        self.lettered = (self.first == LOWER) | (self.first == UPPER)
        self.plain = (
            self.lettered
            & (self.second != UPPER)
            & (self.next_to_last <= UPPER)
            & (self.last != SYMBOL)
        )

    def word_share(self, mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, self.words.offsets) / (
            self.words.counts + SMOOTHING_WORDS
        )

    def character_share(self, *kinds: int) -> np.ndarray:
        counts = sum(
            segment_sums(self._kinds == kind, self._character_offsets) for kind in kinds
        )
        return counts / (
            segment_sums(self.lengths, self.words.offsets) + 5 * SMOOTHING_WORDS
        )


def _label_symbols(texts: SurfaceFeatures) -> np.ndarray:
    return BAD * (texts.character_share(SYMBOL) > 0.07)


def _label_few_letters(texts: SurfaceFeatures) -> np.ndarray:
    return BAD * (texts.character_share(DIGIT, STOP, EXCLAMATION, PAUSE, SYMBOL) > 0.25)


def _label_excess_uppercase(texts: SurfaceFeatures) -> np.ndarray:
    return BAD * (texts.character_share(UPPER) > 0.4)


def _label_repeated_punctuation(texts: SurfaceFeatures) -> np.ndarray:
    return BAD * (
        texts.word_share((texts.last >= STOP) & (texts.next_to_last >= STOP)) > 0.3
    )


def _label_non_words(texts: SurfaceFeatures) -> np.ndarray:
    return BAD * (texts.word_share(~texts.lettered) > 0.3)


def _label_consecutive_repeats(texts: SurfaceFeatures) -> np.ndarray:
    return BAD * (texts.word_share(texts.stuttered) > 0.25)


def _label_repetition(texts: SurfaceFeatures) -> np.ndarray:
    return BAD * (texts.word_share(texts.echoed) > 0.5)


def _label_keyword_list(texts: SurfaceFeatures) -> np.ndarray:
    """Flag likely keyword lists, which lack the short function words found in prose."""
    return BAD * (
        (texts.word_share(texts.lettered & (texts.lengths <= 3)) < 0.05)
        & (texts.words.counts >= 30)
    )


def _label_plain_words(texts: SurfaceFeatures) -> np.ndarray:
    ratio = segment_sums(
        texts.plain & ~texts.stuttered, texts.words.offsets
    ) / np.maximum(texts.words.counts, 1)
    return GOOD * (ratio > 0.8) + BAD * (ratio < 0.55)


def _label_sentences(texts: SurfaceFeatures) -> np.ndarray:
    stop_ratio = texts.word_share(texts.plain & (texts.last == STOP) & ~texts.stuttered)
    return GOOD * (
        (stop_ratio > 0.02)
        & (stop_ratio < 0.3)
        & (texts.word_share(texts.plain & ~texts.echoed) > 0.6)
    )


def _label_function_words(texts: SurfaceFeatures) -> np.ndarray:
    ratio = texts.word_share(
        (texts.first == LOWER)
        & (texts.last == LOWER)
        & (texts.lengths <= 3)
        & ~texts.stuttered
    )
    return GOOD * ((ratio > 0.2) & (ratio < 0.7))


LABELLERS: dict[str, Callable[[SurfaceFeatures], np.ndarray]] = {
    "symbols": _label_symbols,
    "few_letters": _label_few_letters,
    "shouting": _label_excess_uppercase,
    "piled_punctuation": _label_repeated_punctuation,
    "non_words": _label_non_words,
    "stutter": _label_consecutive_repeats,
    "repetition": _label_repetition,
    "keyword_list": _label_keyword_list,
    "plain_words": _label_plain_words,
    "sentences": _label_sentences,
    "function_words": _label_function_words,
}
