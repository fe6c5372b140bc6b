"""Toxicity severity by ordinal regression over sparse text features.

Severity has ordered grades from 0 (not toxic) up. A cumulative-link model
predicts them: one set of feature weights is shared by all grades, and ordered
thresholds split the weighted sum into grades. The expected grade of a text is
the sum of the probabilities of passing each threshold.

Features say whether a word, or a word beginning of a few bytes, occurs anywhere
in the text. Two kinds are used: common ones whose frequency differs clearly between toxic and
other training texts, and rare ones that occur almost only in toxic texts, as
many as chance does not explain. So a long harmless text does not add up to a
toxic one. Copies among the training texts count once, as their other words would
seem to go with toxicity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crashlens.llm.tables import balanced_sample, with_fields
from crashlens.llm.words import mix, run_hashes, split_words, text_slices, window_hashes

#: Bytes of the word beginnings used as features, beside whole words.
BEGINNINGS = (4, 5, 6)
#: Common features kept, those with the clearest difference.
FEATURES = 200
#: Rare features may be in this share of texts that are not toxic; so many of them may be chance.
ELSEWHERE, CHANCE = 0.05, 0.05
#: Words of the windows, and number of hashes, by which copies are recognised.
COPY_WORDS, COPY_HASHES = 5, 4
#: A feature needs this many training texts, and this many standard errors of difference.
LEAST_TEXTS, LEAST_SCORE = 4, 8.0
#: Training texts per label at most.
SAMPLE = 2000
#: Highest severity grade.
GRADES = 3


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of every word and word beginning of every row."""
    words = split_words(pc.utf8_lower(column))
    row = np.repeat(np.arange(len(column)), words.counts)
    kinds = [words.hash] + [mix(run_hashes(words.data, words.start, np.minimum(
        words.end, words.start + n)) + np.uint64(n)) for n in BEGINNINGS]
    return np.tile(row, len(kinds)), np.concatenate(kinds)


@dataclass
class ToxicityModel:
    """Known features in ascending order, their weights, and the grades' thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def passed(self, column: pa.Array) -> np.ndarray:
        """For every row, the probability of passing each threshold."""
        row, found = text_features(column)
        total = np.zeros(len(column))
        if len(found) and len(self.features):
            at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            hit = self.features[at] == found
            pairs = np.unique(row[hit] * len(self.features) + at[hit])
            np.add.at(total, pairs // len(self.features),
                      self.weights[pairs % len(self.features)])
        return 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -50, 50)))


def severity_grades(toxic: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Grades for texts that are only labelled toxic or not.

    Texts that are not toxic have grade 0. Toxic ones are graded 1 to
    ``GRADES`` in equal parts by their number of toxic marks.
    """
    grades = np.zeros(len(toxic), dtype=np.int64)
    if toxic.any():
        cuts = np.quantile(marks[toxic], np.arange(1, GRADES) / GRADES)
        grades[toxic] = 1 + np.searchsorted(cuts, marks[toxic])
    return grades


def fit_grades(present: np.ndarray, grades: np.ndarray,
               rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds of a cumulative logit model."""
    above = np.where(grades[:, None] > np.arange(GRADES), 1.0, -1.0)
    toxic = grades > 0
    # Toxic and other texts weigh the same, however many there are of each.
    weight = (0.5 / np.maximum(1, np.where(toxic, toxic.sum(), (~toxic).sum())))[:, None]
    weights, gaps = np.zeros(present.shape[1]), np.full(GRADES, 1.0)
    speed, gap_speed = np.zeros_like(weights), np.zeros_like(gaps)
    for _ in range(rounds):
        # Gaps between thresholds stay positive, which keeps the grades in order.
        thresholds = np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))
        margin = above * ((present @ weights)[:, None] - thresholds)
        pull = above / (1 + np.exp(np.clip(margin, -50, 50))) * weight
        by_threshold = -np.cumsum(pull.sum(axis=0)[::-1])[::-1]
        by_threshold[1:] *= np.exp(gaps[1:])
        speed = 0.9 * speed + present.T @ pull.sum(axis=1) - 2e-4 * weights
        gap_speed = 0.9 * gap_speed + by_threshold
        weights, gaps = weights + 0.5 * speed, gaps + 0.2 * gap_speed
    return weights, np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))


def first_copies(texts: pa.Array) -> np.ndarray:
    """Mask of the texts that are no near copy of an earlier one.

    Copies share most word windows, so one of a few smallest hashes is nearly always equal.
    """
    words = split_words(texts)
    rng, seen = np.random.default_rng(3), [set() for _ in range(COPY_HASHES)]
    factors = rng.integers(1, 1 << 63, COPY_HASHES, dtype=np.uint64) | np.uint64(1)
    first = np.ones(len(texts), dtype=bool)
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if b > a:
            own = window_hashes(words.hash[a:b], min(COPY_WORDS, b - a))
            lowest = [int((own * f).min()) for f in factors]
            first[i] = not any(h in known for h, known in zip(lowest, seen))
            for h, known in zip(lowest, seen):
                known.add(h)
    return first


def rarely_elsewhere(inside: np.ndarray, outside: np.ndarray, share: float) -> np.ndarray:
    """Which features occur almost only in toxic texts, and more often than by chance.

    ``inside`` and ``outside`` count toxic and other texts with the feature, and
    ``share`` is how many texts are toxic. Chance makes as many features one-sided the other way, so
    those tell how one-sided a feature must be for few to be chance.
    """
    tested = np.flatnonzero(inside + outside >= LEAST_TEXTS)

    def chance(most: np.ndarray, few: np.ndarray, share: float) -> np.ndarray:
        """How likely a feature falls on one side at least this clearly."""
        pairs, which = np.unique(np.stack([most + few, few])[:, tested].astype(int), axis=1,
                                 return_inverse=True)
        tail = [sum(comb(n, j) * share ** (n - j) * (1 - share) ** j for j in range(k + 1))
                if k <= ELSEWHERE * n and n < 1000 else 1.0 for n, k in pairs.T.tolist()]
        return np.array(tail)[which.ravel()]

    if not len(tested) or not 0 < share < 1:
        return tested[:0]
    toxic, other = chance(inside, outside, share), np.sort(chance(outside, inside, 1 - share))
    bars = np.unique(toxic[toxic < 1])
    by_chance = np.searchsorted(other, bars, "right") + 1
    good = by_chance <= CHANCE * np.searchsorted(np.sort(toxic), bars, "right")
    return tested[toxic <= bars[good].max()] if good.any() else tested[:0]


def fit_toxicity(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Chooses the features and fits the model to labelled texts."""
    row, found = text_features(texts)
    order = np.lexsort((row, found))
    row, found = row[order], found[order]
    fresh = np.ones(len(row), dtype=bool)
    fresh[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    row, found = row[fresh], found[fresh]
    features, which = np.unique(found, return_inverse=True)
    once = first_copies(texts)
    inside = np.bincount(which, (toxic & once)[row], len(features))
    outside = np.bincount(which, (~toxic & once)[row], len(features))
    n, m = (toxic & once).sum(), (~toxic & once).sum()
    share = (inside + outside) / (n + m)
    score = (inside / max(1, n) - outside / max(1, m)) / np.sqrt(
        np.maximum(share * (1 - share), 1e-9) * (1 / max(1, n) + 1 / max(1, m)))
    useful = np.flatnonzero((np.abs(score) >= LEAST_SCORE) & (inside + outside >= LEAST_TEXTS))
    common = useful[np.argsort(-np.abs(score[useful]), kind="stable")[:FEATURES]]
    kept = np.union1d(common, rarely_elsewhere(inside, outside, n / max(1, n + m)))
    place = np.full(len(features), -1)
    place[kept] = np.arange(len(kept))
    known = place[which] >= 0
    present = np.zeros((len(texts), len(kept)), dtype=np.float32)
    present[row[known], place[which[known]]] = 1
    marks = present[:, score[kept] > 0].sum(axis=1)
    weights, thresholds = fit_grades(present, severity_grades(toxic, marks))
    return ToxicityModel(features[kept], weights, thresholds)


def learn_toxicity(labelled: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """A model from rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1); None without any.

    At most about ``sample`` whole texts per label are used. Rows without a text
    or a label teach nothing.
    """
    chosen = balanced_sample(labelled.select("doc_id", "text", "toxic").where(
        "toxic IS NOT NULL AND text IS NOT NULL"), "toxic", sample).toArrow()
    if not chosen.num_rows:
        return None
    chosen = chosen.sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks()
    return fit_toxicity(chosen["text"].combine_chunks(), chosen["toxic"].to_numpy() > 0)


def grade_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Adds ``severity``, ``grade`` and ``toxic`` from the whole ``text``.

    ``severity`` is the expected grade (0 to ``GRADES``), ``grade`` the likeliest
    side of each threshold counted up, and ``toxic`` says that it is over 0.
    NULL and empty texts, and all texts without a model, have severity 0.
    Columns of the added names are replaced, all others are kept.
    """
    docs = docs.drop("severity", "grade", "toxic")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                empty = pc.fill_null(pc.equal(pc.utf8_trim_whitespace(part["text"]), ""), True)
                passed = (np.zeros((part.num_rows, GRADES)) if model is None
                          else model.passed(part["text"]))
                passed[empty.to_numpy(zero_copy_only=False)] = 0
                grade = (passed >= 0.5).sum(axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(passed.sum(axis=1)), pa.array(grade),
                     pa.array(grade > 0)], names=[*names, "severity", "grade", "toxic"])

    return docs.mapInArrow(run, with_fields(
        docs.schema, "severity double, grade int, toxic boolean"))
