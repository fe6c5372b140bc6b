"""Document quality from raw bytes with a small convolutional network in numpy.

A text is cut into overlapping chunks that together cover every byte. Learned
filters slide over each chunk, and each filter reports its strongest response
there. The responses, averaged over the chunks, go through one small layer that gives the
probability of good quality. Repetitive or machine-made text excites few
filters, whatever its length or language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.tables import balanced_sample, with_fields
from crashlens.llm.words import text_bytes, text_slices

#: Bytes a filter sees, and filter positions per chunk.
WIDTH, CHUNK = 7, 192
#: Numbers per byte, filters, and units of the last layer.
EMBEDDING, FILTERS, UNITS = 6, 24, 12
#: Training texts per label at most.
SAMPLE = 600
_AT_ONCE = 64


def chunks(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte chunks of all rows, and the row of each.

    The last chunk of a text ends with it; a text shorter than one chunk is
    filled up with zero bytes, and an empty text is one chunk of them.
    """
    data, offsets = text_bytes(column)
    span = CHUNK + WIDTH - 1
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - WIDTH + 1) // CHUNK))
    row = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(number * CHUNK, np.maximum(sizes[row] - span, 0))
    at = start[:, None] + np.arange(span)
    inside = at < sizes[row][:, None]
    padded = np.append(data, np.uint8(0))
    return padded[np.where(inside, at + offsets[row][:, None], len(data))], row


@dataclass
class QualityModel:
    """The network's parameters."""

    embedding: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    layer: np.ndarray
    layer_shift: np.ndarray
    last: np.ndarray
    last_shift: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 1) -> QualityModel:
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(normal(256, EMBEDDING, scale=1), normal(
            WIDTH, EMBEDDING, FILTERS, scale=(WIDTH * EMBEDDING) ** -0.5),
            np.zeros(FILTERS, np.float32), normal(FILTERS, UNITS, scale=FILTERS ** -0.5),
            np.zeros(UNITS, np.float32), normal(UNITS, scale=UNITS ** -0.5),
            np.zeros(1, np.float32))

    def strongest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in every chunk, and its position."""
        responses = np.empty((len(parts), FILTERS), np.float32)
        places = np.empty((len(parts), FILTERS), np.int64)
        span = WIDTH * EMBEDDING
        filters = np.ascontiguousarray(self.filters.reshape(span, FILTERS).T)
        for a in range(0, len(parts), _AT_ONCE):
            seen = self.embedding[parts[a:a + _AT_ONCE]].reshape(-1, parts.shape[1] * EMBEDDING)
            views = np.lib.stride_tricks.sliding_window_view(seen, span, axis=1)[:, ::EMBEDDING]
            # One matrix product for all filters and positions.
            out = (filters @ views.reshape(-1, span).T).reshape(FILTERS, len(seen), CHUNK)
            best = out.argmax(axis=2)
            places[a:a + _AT_ONCE] = best.T
            responses[a:a + _AT_ONCE] = np.take_along_axis(out, best[:, :, None], 2)[:, :, 0].T
        return responses + self.shift, places

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of good quality of every row."""
        parts, row = chunks(column)
        found = np.tanh(self.strongest(parts)[0])
        mean = np.add.reduceat(found, np.searchsorted(row, np.arange(len(column))))
        mean /= np.bincount(row)[:, None]
        units = np.tanh(mean @ self.layer + self.layer_shift)
        return 1 / (1 + np.exp(-(units @ self.last + self.last_shift).astype(np.float64)))


def fit_quality(texts: pa.Array, labels: np.ndarray, weights: np.ndarray,
                epochs: int = 10, batch: int = 16, rate: float = 0.004) -> QualityModel:
    """Trains the network on whole texts by Adam, in batches of ``batch`` texts."""
    model, rng = QualityModel.fresh(), np.random.default_rng(2)
    names = [f.name for f in fields(model)]
    first = {n: np.zeros_like(getattr(model, n)) for n in names}
    second = {n: np.zeros_like(getattr(model, n)) for n in names}
    parts, row = chunks(texts)
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    step, steps = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for a in range(0, len(order), batch):
            chosen = order[a:a + batch]
            sizes = np.diff(bounds)[chosen]
            own = np.concatenate([parts[bounds[i]:bounds[i + 1]] for i in chosen])
            text = np.repeat(np.arange(len(chosen)), sizes)
            responses, places = model.strongest(own)
            found = np.tanh(responses)
            mean = np.add.reduceat(found, np.cumsum(sizes) - sizes) / sizes[:, None]
            mean = mean.astype(np.float32)
            units = np.tanh(mean @ model.layer + model.layer_shift)
            score = 1 / (1 + np.exp(-(units @ model.last + model.last_shift)))
            wrong = ((score - labels[chosen]) * weights[chosen] / batch).astype(np.float32)
            to_units = wrong[:, None] * model.last * (1 - units ** 2)
            to_found = ((to_units @ model.layer.T) / sizes[:, None])[text] * (1 - found ** 2)
            change = {"last": units.T @ wrong, "last_shift": wrong.sum(keepdims=True),
                      "layer": mean.T @ to_units, "layer_shift": to_units.sum(axis=0),
                      "shift": to_found.sum(axis=0)}
            # The bytes under every filter where it responded most: chunk, filter, byte.
            seen = own[np.arange(len(own))[:, None, None], places[:, :, None] + np.arange(WIDTH)]
            pull = to_found[:, :, None, None]
            change["filters"] = (model.embedding[seen] * pull).sum(axis=0).transpose(1, 2, 0)
            cell = seen[..., None].astype(np.int64) * EMBEDDING + np.arange(EMBEDDING)
            change["embedding"] = np.bincount(
                cell.ravel(), (pull * model.filters.transpose(2, 0, 1)).ravel(),
                model.embedding.size).reshape(model.embedding.shape)
            step += 1
            for n in names:
                first[n] += 0.1 * (change[n] - first[n])
                second[n] += 0.01 * (change[n] ** 2 - second[n])
                pace = rate * (1 - step / (steps + 1)) * (1 - 0.99 ** step) ** 0.5 / (
                    1 - 0.9 ** step)
                setattr(model, n, (getattr(model, n) - pace * first[n] / (
                    np.sqrt(second[n]) + 1e-8)).astype(np.float32))
    return model


def learn_quality(labelled: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """A model from rows with ``doc_id``, ``text`` and ``quality`` (0 or 1); None without any.

    At most about ``sample`` whole texts per label are used, weighted so that
    scores follow the labels' true shares. NULL texts count as empty; rows
    without a label teach nothing.
    """
    rows = labelled.select("doc_id", "text", "quality").where("quality IS NOT NULL")
    shares = dict(map(tuple, rows.groupBy("quality").count().collect()))
    if not shares:
        return None
    chosen = balanced_sample(rows, "quality", sample).toArrow().combine_chunks()
    chosen = chosen.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    labels = chosen["quality"].to_numpy().astype(np.int64)
    present = np.bincount(labels, minlength=2)
    weight = np.array([shares.get(k, 0) / max(1, present[k]) for k in (0, 1)])
    weight *= len(labels) / sum(shares.values())
    return fit_quality(chosen["text"].combine_chunks(), labels, weight[labels])


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Adds ``score``, the probability that the whole ``text`` is of good quality.

    NULL texts are scored as empty ones. Without a model every score is 0.5. A
    column named ``score`` is replaced, all others are kept.
    """
    docs = docs.drop("score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=1 << 20):
                found = (np.full(part.num_rows, 0.5) if model is None
                         else model.scores(part["text"]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)],
                                                 names=[*names, "score"])

    return docs.mapInArrow(run, with_fields(docs.schema, "score double"))
