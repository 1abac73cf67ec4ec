"""Labelling functions that vote junk or good on a text, and a model that estimates their accuracy without ground truth."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import reduce_segments
from tallyhouse.llm.words import TokenizedTexts, combine

JUNK, ABSTAIN, GOOD = -1, 0, 1


class LabellingFunction(NamedTuple):
    """Votes junk if its ratio exceeds ``limit`` and good otherwise. Abstains on texts shorter than ``least_words``."""

    limit: float
    least_words: int


LABELLING_FUNCTIONS = {
    "symbols": LabellingFunction(0.08, 15),
    "marked_words": LabellingFunction(0.3, 5),
    "letterless_words": LabellingFunction(0.35, 20),
    "shouted_words": LabellingFunction(0.5, 5),
    "content_words": LabellingFunction(0.95, 30),
    "stuttered_words": LabellingFunction(0.3, 5),
    "commonest_word": LabellingFunction(0.25, 20),
    "repeated_phrases": LabellingFunction(0.5, 8),
    "repeated_lines": LabellingFunction(0.5, 8),
}
# The labelling functions that each junk category is expected to trigger.
JUNK_CATEGORIES = {
    "markup": ("symbols", "marked_words", "letterless_words", "content_words"),
    "shouting": ("shouted_words", "marked_words"),
    "stuttering": ("stuttered_words", "commonest_word", "repeated_phrases"),
    "boilerplate": ("repeated_phrases", "repeated_lines"),
}
# Common stop words in English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from have in is it not of on or that the this to was we with you
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las los no para por se su una y
""".split()
# Symbols that are rare in ordinary prose.
SYMBOL_PATTERN = r"[\pS#%&*@\\_{}]|[!?][!?]"
# The label model's priors, weighted as this many documents.
PRIOR_PSEUDOCOUNT = 10
PRIOR_GOOD_SHARE = 0.8
FALSE_ALARM = 0.02
EXPECTED_ALARM = 0.9
OTHER_ALARM = 0.2
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class TextMetrics:
    """Tokens, per-text term frequencies and one ratio per labelling function for a batch of texts."""

    words: TokenizedTexts
    used_by: np.ndarray
    used_word: np.ndarray
    uses: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextMetrics:
        """Compute metrics over whole texts. A ratio is NaN where its labelling function abstains."""
        words = TokenizedTexts.between_spaces(texts)
        vocabulary = words.distinct
        codes = words.codes
        text_indices = words.owners
        word_counts = words.counts

        def sum_per_text(per_word: pa.Array) -> np.ndarray:
            return reduce_segments(
                np.add,
                per_word.to_numpy(zero_copy_only=False).take(codes),
                words.offsets,
            )

        def count_per_text(indices: np.ndarray) -> np.ndarray:
            return np.bincount(indices, minlength=len(texts))

        term_text_indices, term_codes, term_counts = _count_term_frequencies(words)
        symbol_counts = pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)
        is_stop_word = pc.is_in(
            pc.utf8_rtrim(pc.utf8_lower(vocabulary), ".,"), pa.array(STOP_WORDS)
        )
        metric_counts = {
            "marked_words": sum_per_text(pc.greater(symbol_counts, 0)),
            "letterless_words": word_counts
            - sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
            "shouted_words": sum_per_text(
                pc.and_(
                    pc.utf8_is_upper(vocabulary),
                    pc.greater(pc.utf8_length(vocabulary), 2),
                )
            ),
            "content_words": word_counts - sum_per_text(is_stop_word),
            "stuttered_words": count_per_text(
                text_indices[1:][
                    (codes[1:] == codes[:-1]) & (text_indices[1:] == text_indices[:-1])
                ]
            ),
            "commonest_word": reduce_segments(
                np.maximum,
                term_counts,
                np.searchsorted(term_text_indices, np.arange(len(texts) + 1)),
            ),
            "repeated_phrases": count_per_text(
                _find_repeated_trigrams(codes, text_indices)
            ),
        }
        lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
        ratios = {
            **{
                name: count / np.maximum(word_counts, 1)
                for name, count in metric_counts.items()
            },
            "symbols": sum_per_text(symbol_counts)
            / np.maximum(sum_per_text(pc.utf8_length(vocabulary)), 1),
            "repeated_lines": (
                lines.counts - count_per_text(_count_term_frequencies(lines)[0])
            )
            / np.maximum(lines.counts, 1),
        }
        columns = [
            np.where(word_counts >= labeller.least_words, ratios[name], np.nan)
            for name, labeller in LABELLING_FUNCTIONS.items()
        ]
        return cls(
            words, term_text_indices, term_codes, term_counts, np.column_stack(columns)
        )

    @property
    def votes(self) -> np.ndarray:
        """The vote matrix, with one row per text and one column per labelling function."""
        thresholds = [labeller.limit for labeller in LABELLING_FUNCTIONS.values()]
        return np.select(
            [self.shares > thresholds, self.shares <= thresholds], [JUNK, GOOD], ABSTAIN
        ).astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) for good text and each junk category, and per-class junk vote rates (``alarms``)."""

    shares: np.ndarray
    alarms: np.ndarray

    @classmethod
    def estimate(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation (Dawid and Skene, 1979) over the distinct vote rows and their counts.

        Junk is modelled as a mixture of categories. A single junk class would collapse to the most common category
        and classify the others as good.
        """
        is_expected = [
            [name in names for name in LABELLING_FUNCTIONS]
            for names in JUNK_CATEGORIES.values()
        ]
        model = prior = cls(
            np.array(
                [
                    PRIOR_GOOD_SHARE,
                    *[(1 - PRIOR_GOOD_SHARE) / len(JUNK_CATEGORIES)]
                    * len(JUNK_CATEGORIES),
                ]
            ),
            np.vstack(
                [
                    np.full(len(LABELLING_FUNCTIONS), FALSE_ALARM),
                    np.where(is_expected, EXPECTED_ALARM, OTHER_ALARM),
                ]
            ),
        )
        for _ in range(MAX_ITERATIONS):
            responsibilities = model.memberships(votes)
            soft_counts = responsibilities.T * counts
            model = cls(
                (soft_counts.sum(axis=1) + PRIOR_PSEUDOCOUNT * prior.shares)
                / (counts.sum() + PRIOR_PSEUDOCOUNT),
                (soft_counts @ (votes == JUNK) + PRIOR_PSEUDOCOUNT * prior.alarms)
                / (soft_counts @ (votes != ABSTAIN) + PRIOR_PSEUDOCOUNT),
            )
            if np.allclose(
                model.memberships(votes), responsibilities, rtol=0, atol=1e-5
            ):
                break
        return model

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated fraction of correct votes for each labelling function."""
        accuracy = (
            self.shares[0] * (1 - self.alarms[0]) + self.shares[1:] @ self.alarms[1:]
        )
        return dict(zip(LABELLING_FUNCTIONS, accuracy.tolist()))

    def memberships(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probabilities of good text and of each junk category for each row of votes."""
        likelihoods = np.exp(
            (votes == JUNK) @ np.log(self.alarms.T)
            + (votes == GOOD) @ np.log1p(-self.alarms.T)
        )
        return likelihoods * self.shares / (likelihoods @ self.shares)[:, None]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of good text for each row of votes."""
        return self.memberships(votes)[:, 0]


def _count_term_frequencies(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word code and count of each distinct (text, word) pair, sorted by text."""
    pairs, counts = np.unique(words.owners << 32 | words.codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _find_repeated_trigrams(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the text index of each word trigram that already occurred earlier in the same text."""
    is_same_text = text_indices[2:] == text_indices[:-2]
    trigram_hashes = reduce(combine, [codes[:-2], codes[1:-1], codes[2:]]) >> np.uint64(
        24
    )
    sorted_keys = np.sort(
        (text_indices[2:] << 40 | trigram_hashes.view(np.int64))[is_same_text]
    )
    return sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40
