"""Detect licenses in text by comparing word bigrams against templates with the Dice coefficient.

A license is usually a small part of a document, so every window of consecutive words is a candidate, up to the
full text. Two size bounds prune the search without losing matches. If a window A and a template T have a Dice score
of at least t, they share at least ``t / (2 - t) * |T|`` bigrams, which rules out most templates for most documents
up front. A also has at most ``(2 - t) / t * |T|`` bigrams, which limits the window size.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonalog.llm.columns import WORD_PATTERN
from zonalog.llm.license_templates import LicenseTemplate, standard_templates
from zonalog.llm.sharing import broadcast_model
from zonalog.llm.words import (
    Words,
    chain,
    distinct,
    find,
    apply_text_udf,
    normalize_words,
    concat_ranges,
    split_words,
)

_MATCHES_TYPE = (
    "array<struct<license string, category string, dice double, start int, end int>>"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "category": pa.string(),
            "dice": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)


def _normalise_words(texts: pa.Array) -> Words:
    """Tokenize and lowercase, strip punctuation, comment markers and bullets, and map "licence" to "license"."""
    words = split_words(texts)
    return words.respelt(
        pc.replace_substring(normalize_words(words.vocabulary), "licenc", "licens")
    )


def _bigram_hashes(words: Words) -> np.ndarray:
    """Hash adjacent word pairs. Entry ``i`` starts at word ``i``, even if the pair crosses a text boundary."""
    hashes = words.hashes()
    return chain(hashes[:-1], hashes[1:])


def _bigram_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    words = _normalise_words(pa.array([text or "" for text in texts], pa.string()))
    bigrams = _bigram_hashes(words)
    return [
        distinct(bigrams[start : max(stop - 1, start)])
        for start, stop in pairwise(words.bounds)
    ]


def _prev_next_occurrences(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each bigram's previous occurrence (or -1) and next occurrence (or ``len(bigrams)``)."""
    order = np.argsort(bigrams, kind="stable")
    is_repeat = bigrams[order[1:]] == bigrams[order[:-1]]
    prev_idx = np.full(len(bigrams), -1)
    next_idx = np.full(len(bigrams), len(bigrams))
    prev_idx[order[1:][is_repeat]], next_idx[order[:-1][is_repeat]] = (
        order[:-1][is_repeat],
        order[1:][is_repeat],
    )
    return prev_idx, next_idx


class LicenseMatcher:
    """Match texts against template bigram sets, using an inverted index from bigram to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice_percent: int):
        bigram_sets = _bigram_sets([template.text for template in templates])
        self.templates = [
            template
            for template, bigrams in zip(templates, bigram_sets)
            if len(bigrams)
        ]
        self.sets = [bigrams for bigrams in bigram_sets if len(bigrams)]
        self.telling = [
            np.intersect1d(
                np.concatenate([bigrams[:0], *_bigram_sets(template.telling)]), bigrams
            )
            for template, bigrams in zip(self.templates, self.sets)
        ]
        self.percent = min_dice_percent
        sizes = np.array([len(bigrams) for bigrams in self.sets], np.int64)
        self.fewest = -(-sizes * self.percent // (200 - self.percent))
        self.most = sizes * (200 - self.percent) // self.percent

        all_bigrams = np.concatenate([np.zeros(0, np.uint64), *bigram_sets])
        order = np.argsort(all_bigrams)
        self.known, starts = np.unique(all_bigrams[order], return_index=True)
        self.owner_starts = np.append(starts, len(all_bigrams))
        self.owners = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.tells = np.concatenate(
            [np.zeros(0, bool), *map(np.isin, self.sets, self.telling)]
        )[order]
        self.telling_sizes = np.array(
            [len(bigrams) for bigrams in self.telling], np.int64
        )

    def candidates(self, texts: pa.Array) -> dict[int, list[int]]:
        """Map each text index to the templates it shares enough bigrams with, including all required ones, in any order."""
        words = _normalise_words(texts)
        bigram_ids = find(self.known, _bigram_hashes(words))
        positions = np.flatnonzero(bigram_ids >= 0)
        text_ids = np.searchsorted(words.bounds, positions, "right") - 1
        text_ids, bigram_ids = np.divmod(
            distinct(text_ids * len(self.known) + bigram_ids[positions]),
            max(len(self.known), 1),
        )
        lengths = self.owner_starts[bigram_ids + 1] - self.owner_starts[bigram_ids]
        postings = concat_ranges(self.owner_starts[bigram_ids], lengths)
        pairs = np.repeat(text_ids, lengths) * len(self.sets) + self.owners[postings]
        pairs, pair_ids, overlap = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        text_ids, template_ids = np.divmod(pairs, max(len(self.sets), 1))
        has_required = (
            np.bincount(pair_ids, self.tells[postings], len(pairs))
            == self.telling_sizes[template_ids]
        )
        is_candidate = has_required & (overlap >= self.fewest[template_ids])
        candidates_by_text = {}
        for text_id, template_id in zip(
            text_ids[is_candidate].tolist(), template_ids[is_candidate].tolist()
        ):
            candidates_by_text.setdefault(text_id, []).append(template_id)
        return candidates_by_text

    def _matches(
        self,
        template_id: int,
        bigrams: np.ndarray,
        prev_idx: np.ndarray,
        next_idx: np.ndarray,
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield (Dice score, overlap, first word, last word) for the best matching window at each start position.

        Only windows that start with a template bigram and end before it repeats are checked: otherwise the window
        starting one word later scores at least as well. This keeps the cost linear even for repetitive text.
        """
        template_size = len(self.sets[template_id])
        min_overlap = self.fewest[template_id]
        max_bigrams = self.most[template_id]
        is_shared, is_required = (
            find(bigram_sets[template_id], bigrams) >= 0
            for bigram_sets in (self.sets, self.telling)
        )
        starts = np.flatnonzero(is_shared)
        for start in starts[: max(len(starts) - min_overlap + 1, 0)].tolist():
            length = max_bigrams
            while (
                start + length < next_idx[start]
                and (prev_idx[start : start + length] < start).sum() < max_bigrams
            ):
                length *= 2
            window = slice(start, min(start + length, next_idx[start]))
            is_new = prev_idx[window] < start
            overlap = np.cumsum(is_new & is_shared[window])
            total_size = np.cumsum(is_new) + template_size
            has_required = np.cumsum(is_new & is_required[window]) == len(
                self.telling[template_id]
            )
            dice = np.where(
                has_required & (200 * overlap >= self.percent * total_size),
                2 * overlap / total_size,
                0,
            )
            if dice[best := int(dice.argmax())]:
                yield float(dice[best]), int(overlap[best]), start, start + best + 1

    def scan(self, text: str, template_ids: list[int]) -> list[dict]:
        """Return the best non-overlapping matches, ordered by position in the text."""
        tokens = list(re.finditer(WORD_PATTERN, text))
        words = _normalise_words(pa.array([token[0] for token in tokens], pa.string()))
        bigrams = _bigram_hashes(words)
        word_to_token = words.owners()
        occurrences = _prev_next_occurrences(bigrams)
        matches = [
            (*match, template_id)
            for template_id in template_ids
            for match in self._matches(template_id, bigrams, *occurrences)
        ]

        # Rank by overlap weighted by squared Dice score, so a full license text outranks the notice in its first line.
        matches.sort(
            key=lambda match: (
                -match[0] ** 2 * match[1],
                match[2],
                match[3],
                self.templates[match[4]],
            )
        )
        is_covered = np.zeros(len(word_to_token), bool)
        results = []
        for dice, _, first, last, template_id in matches:
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                license_id, category, *_ = self.templates[template_id]
                span = {
                    "start": tokens[word_to_token[first]].start(),
                    "end": tokens[word_to_token[last]].end(),
                }
                results.append(
                    {"license": license_id, "category": category, "dice": dice, **span}
                )
        return sorted(results, key=lambda match: match["start"])

    def scan_all(self, texts: pa.Array) -> pa.Array:
        results = [[] for _ in range(len(texts))]
        for text_id, template_ids in self.candidates(texts).items():
            results[text_id] = self.scan(texts[text_id].as_py(), template_ids)
        return pa.array(results, _MATCHES_ARROW_TYPE)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice_percent: int = 80,
) -> DataFrame:
    """Add a ``licenses`` column with the text spans that match a template (default: ``standard_templates``).

    Each match has ``license``, ``category``, ``dice``, and ``start`` and ``end`` offsets in code points. When matches
    overlap, the one with the most shared bigrams, weighted by squared Dice score, is kept; ties are broken by position,
    then by license name. Null or empty text has no matches, and templates of fewer than two words never match. Each
    row is scanned independently and in full, without a shuffle. An existing ``licenses`` column is overwritten.
    """
    if not 0 < min_dice_percent <= 100:
        raise ValueError("min_dice_percent must lie between 1 and 100")
    resolved_templates = standard_templates() if templates is None else templates
    matcher = broadcast_model(
        documents.sparkSession, LicenseMatcher(resolved_templates, min_dice_percent)
    )
    return documents.withColumn(
        "licenses",
        apply_text_udf(lambda texts: matcher.value.scan_all(texts), _MATCHES_TYPE),
    )
