"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier over byte
trigrams learns each bit, that is, to tell one set of languages from the rest.
A text belongs to the language whose codeword loses least against the
classifiers' outputs, where each bit counts by how well its classifier did in
training; a bit that fails is outvoted by the others. If the second-best
codeword is nearly as good, the result is flagged as ambiguous. A text that fits
every codeword and every language's mean trigram shares worse than nearly all training
texts of its length is like none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import balanced_sample, with_fields
from crashlens.llm.words import text_bytes, text_slices

#: Result for texts without a letter.
UNDETERMINED = "und"
#: Hashed trigram counts per text.
FEATURES = 2048
#: Training texts per language at most.
SAMPLE = 1000
#: Texts are compared with training texts of their length, in classes that double up to this one.
LENGTHS = 16
#: Shorter texts (in bytes) are never taken for texts in no language.
TELLING = 128
#: Share of training texts that may lie beyond either limit, since some are junk themselves.
OUTLIERS = 0.005
#: Such a text is at most this share as like a language as the limit.
MARGIN = 0.95
#: A result is ambiguous if the best language's share is below this.
CLEAR = 0.6

#: Bytes as the classifiers see them: A-Z folded, ASCII signs and digits as spaces.
_FOLDED = np.full(256, 0x20, dtype=np.uint32)
_FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLDED[0x80:] = np.arange(0x80, 0x100)


def trigram_shares(column: pa.Array) -> np.ndarray:
    """Square roots of each text's hashed trigram shares, over the whole text."""
    padded = pc.binary_join_element_wise(" ", pc.fill_null(column, ""), " ", "")
    data, offsets = text_bytes(padded)
    codes = _FOLDED[data]
    grams = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) \
        + codes[2:] * np.uint32(0xC2B2AE3D)
    grams = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
             >> np.uint32(32 - int(np.log2(FEATURES)))).astype(np.int64)
    out = np.zeros((len(column), FEATURES), dtype=np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b - a > 2:
            out[i] = np.bincount(grams[a:b - 2], minlength=FEATURES)
    out /= np.maximum(out.sum(axis=1, keepdims=True), 1)
    return np.sqrt(out, out=out)


def codewords(classes: int) -> np.ndarray:
    """One row of -1 and 1 per class; columns are different ways to split the classes.

    Up to six classes get every split. More classes get random splits, twelve
    for each doubling of their number.
    """
    if classes <= 6:
        splits = range(1, max(2, 1 << classes - 1))
        return np.array([[1 if s >> c & 1 else -1 for s in splits] for c in range(classes)])
    rng = np.random.default_rng(11)
    return rng.choice([-1, 1], size=(classes, 12 * int(np.ceil(np.log2(classes)))))


@dataclass
class LanguageModel:
    """Weights of the bit classifiers and the codewords that they spell."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray
    means: np.ndarray
    #: Highest loss and lowest likeness of most training texts in each length class.
    limits: np.ndarray | None = None

    def losses(self, features: np.ndarray) -> np.ndarray:
        """What each language's codeword loses against the classifiers."""
        out = features @ self.weights + self.bias
        return np.stack([np.logaddexp(0, -code * out) @ self.trust for code in self.codes], axis=1)

    def shares(self, features: np.ndarray) -> np.ndarray:
        """How well each language's codeword fits, as shares that add up to 1."""
        loss = self.losses(features)
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return fit / fit.sum(axis=1, keepdims=True)

    def distance(self, features: np.ndarray) -> np.ndarray:
        """Loss of the best codeword, and likeness to the nearest mean, of every text."""
        return np.stack([self.losses(features).min(axis=1), (features @ self.means.T).max(axis=1)])

    def unlike(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether texts of so many bytes are further from all languages than training texts."""
        loss, likeness = self.distance(features)
        most, least = self.limits[:, length_class(sizes)]
        return (sizes >= TELLING) & (loss > most) & (likeness < MARGIN * least)


def length_class(sizes: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(sizes, 1)).astype(np.int64), LENGTHS)


def fit_languages(features: np.ndarray, labels: list[str], sizes: np.ndarray, rounds: int = 120
                  ) -> LanguageModel:
    """Logistic bit classifiers, fitted together by accelerated gradient steps.

    ``sizes`` are the texts' numbers of bytes.
    """
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    own = np.searchsorted(languages, labels)
    target = codes[own].astype(np.float32)
    # Every language weighs the same, however many texts it has.
    weight = (1 / np.bincount(own)[own] / len(languages)).astype(np.float32)[:, None]
    weights = np.zeros((features.shape[1], codes.shape[1]), dtype=np.float32)
    bias = np.zeros(codes.shape[1], dtype=np.float32)
    ahead, ahead_bias = weights.copy(), bias.copy()
    for k in range(rounds):
        wrong = -target * weight / (1 + np.exp(target * (features @ ahead + ahead_bias)))
        new, new_bias = (ahead - 8 * (features.T @ wrong + 1e-5 * ahead),
                         ahead_bias - 2 * wrong.sum(axis=0))
        push = k / (k + 3)
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    right = (np.sign(features @ weights + bias) == target) * weight
    trust = np.maximum(2 * right.sum(axis=0) - 1, 0.01)
    means = np.stack([features[own == k].mean(axis=0) for k in range(len(languages))])
    model = LanguageModel(languages, codes, weights, bias, (trust / trust.mean()).astype(np.float32),
                          means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9))
    loss, likeness = model.distance(features)
    # Shorter texts lie further off, so those of the next shorter class set the limits too.
    near = [length_class(sizes) >= k - 1 for k in range(LENGTHS + 1)]
    near = [n if n.any() else np.full(len(n), True) for n in near]
    model.limits = np.array([[np.quantile(loss[n], 1 - OUTLIERS) for n in near],
                             [np.quantile(likeness[n], OUTLIERS) for n in near]])
    return model


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """A model from rows with ``doc_id``, ``text`` and ``lang``; None without any.

    At most about ``sample`` texts per language are used, each in full. Rows
    without a text or a language teach nothing.
    """
    chosen = balanced_sample(labelled.select("doc_id", "text", "lang")
                             .where("lang IS NOT NULL AND text IS NOT NULL"), "lang", sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = trigram_shares(part["text"]).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), part["lang"],
                     pc.binary_length(part["text"]).cast(pa.int64()),
                     pa.array([x.tobytes() for x in found], pa.binary())],
                    names=["doc_id", "lang", "size", "x"])

    rows = chosen.mapInArrow(features, "doc_id long, lang string, size long, x binary").toArrow()
    if not rows.num_rows:
        return None
    rows = rows.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    found = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(-1, FEATURES)
    return fit_languages(found.astype(np.float32), rows["lang"].to_pylist(),
                         rows["size"].to_numpy())


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``unlike`` from the whole ``text``.

    ``unlike`` marks texts that are like none of the learned languages; they
    still get the nearest one. Texts that are NULL or have no letter are ``und`` with
    score 0, neither ambiguous nor unlike; so is every text if there is no
    model. Columns of the added names are replaced, all others are kept.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous", "unlike")
    names = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = part["text"]
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
                lettered = lettered.to_numpy(zero_copy_only=False)
                if model is None:
                    lettered[:] = False
                    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
                    unlike = lettered
                else:
                    features = trigram_shares(texts)
                    shares = model.shares(features).astype(np.float64)
                    best, score = shares.argmax(axis=1), shares.max(axis=1)
                    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
                    unlike = lettered & model.unlike(features, sizes)
                found = [model.languages[k] if known else UNDETERMINED
                         for k, known in zip(best, lettered)]
                yield pa.RecordBatch.from_arrays(
                    [part[n] for n in names]
                    + [pa.array(found, pa.string()), pa.array(np.where(lettered, score, 0.0)),
                       pa.array(lettered & (score < CLEAR)), pa.array(unlike)],
                    names=[*names, "lang_pred", "score", "ambiguous", "unlike"])

    return docs.mapInArrow(predict, with_fields(
        docs.schema, "lang_pred string, score double, ambiguous boolean, unlike boolean"))
