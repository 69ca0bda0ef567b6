"""A quality classifier: random-indexing word vectors, pooled per document, and a two-layer network.

Every token bucket has a sparse random index vector; its word vector sums the index vectors of its
neighbours in a sample of documents, so tokens used alike have similar vectors.  A document is the
mean, spread and change of its tokens' vectors: junk has odd neighbours, repetition no change.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorpulse.llm.blocks import mix64, text_blocks
from sponsorpulse.llm.samples import draw, held_out

#: Labelled documents that the classifier is fitted to, at most.
SAMPLE = 4000
TOKEN_BITS = 14
DIMENSIONS = 32
#: Entries of an index vector that are not zero.
ENTRIES = 4
NEIGHBOURS = 2
HIDDEN = 32
EPOCHS = 40
#: Documents with a lower probability of being good are rejected.
THRESHOLD = 0.7

_UPPER, _LOWER, _DIGIT, _SPACE, _SIGN = range(5)


def _code_point_kinds() -> np.ndarray:
    """Kinds of the code points below 2**16; all above count as signs."""
    kinds = np.full(1 << 16, _SIGN, np.uint8)
    for c in range(1 << 16):
        char = chr(c)
        kinds[c] = (
            _UPPER if char.isupper() else _LOWER if char.isalpha() else _DIGIT if char.isdigit() else _SPACE if char.isspace() else _SIGN
        )
    return kinds


_KINDS = _code_point_kinds()


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every token, number of tokens per text).

    Tokens are runs of letters, digits or signs; capitals matter.  Every text ends in a token of
    its own, so an empty one has one token.
    """
    codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "replace"), np.uint32)
    kinds = _KINDS[np.minimum(codes, 0xFFFF)]
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    group = np.maximum(kinds, _LOWER)  # capitals and small letters form words together
    group[ends] = 255
    starts = np.flatnonzero(np.diff(group, prepend=254))
    starts = np.union1d(starts, ends)
    length = np.diff(starts, append=len(codes))
    place = np.minimum(np.arange(len(codes)) - np.repeat(starts, length), 31)
    powers = mix64(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)
    hashes = np.add.reduceat((codes + np.uint64(1)) * powers[place], starts)
    kept = group[starts] != _SPACE
    buckets = (mix64(hashes[kept]) >> np.uint64(64 - TOKEN_BITS)).astype(np.int64)
    return buckets, np.diff(np.searchsorted(starts[kept], ends, side="right"), prepend=0)


def word_vectors(blocks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sums of the neighbours' index vectors for every bucket, scaled to length one.

    Each block holds the tokens of some texts, as ``tokens`` returns them.
    """
    n = 1 << TOKEN_BITS
    seeds = mix64(np.arange(n * ENTRIES, dtype=np.uint64)).reshape(n, ENTRIES)
    index = np.zeros((n, DIMENSIONS), np.float32)
    np.add.at(index, (np.arange(n)[:, None], (seeds % DIMENSIONS).astype(int)), np.where(seeds >> np.uint64(63), 1.0, -1.0))
    vectors = np.zeros((n, DIMENSIONS))
    for buckets, sizes in blocks:
        owner = np.repeat(np.arange(len(sizes)), sizes)
        for gap in range(1, NEIGHBOURS + 1):
            near = owner[gap:] == owner[:-gap]
            for a, b in ((buckets[:-gap][near], buckets[gap:][near]), (buckets[gap:][near], buckets[:-gap][near])):
                for d in range(DIMENSIONS):
                    vectors[:, d] += np.bincount(a, index[b, d], n)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class QualityModel:
    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def features(self, texts: list[str]) -> np.ndarray:
        return (pool(self.vectors, *tokens(texts)) - self.center) / self.scale

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of each text to be good."""
        return _sigmoid(_forward(self.layers, self.features(texts))[1] / self.temperature)


def pool(vectors: np.ndarray, buckets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean, spread and change of the token vectors of each text; change compares tokens two places apart."""
    found = vectors[buckets]
    starts = np.cumsum(sizes) - sizes
    change = np.zeros_like(found)
    np.abs(found[2:] - found[:-2], out=change[2:])
    at = (starts[:, None] + np.arange(2)).ravel()  # nothing lies two places before these
    change[at[at < len(change)]] = 0
    mean, square, change = (np.add.reduceat(x, starts) / sizes[:, None] for x in (found, found * found, change))
    return np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)), change]).astype(np.float64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def train(sample: list[tuple[str, int]], seed: int = 0) -> QualityModel | None:
    """Fit a classifier to (text, 0 or 1) pairs; without any there is no model."""
    if not sample:
        return None
    rng = np.random.default_rng(seed)
    texts = pa.RecordBatch.from_pydict({"text": pa.array([t for t, _ in sample], pa.large_string())})
    blocks = [tokens(part) for _, part in text_blocks([texts], "text")]
    vectors = word_vectors(blocks)
    x, y = np.vstack([pool(vectors, *block) for block in blocks]), np.array([float(label) for _, label in sample])
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - center) / scale
    order = rng.permutation(len(y))
    check, fit = order[: len(y) // 5], order[len(y) // 5 :]
    width = x.shape[1]
    layers = [rng.normal(0, (2 / width) ** 0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for _ in range(EPOCHS):
        for at in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            hidden, out = _forward(layers, x[at])
            error = (_sigmoid(out) - y[at]) / len(at)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[at].T @ back + 1e-3 * layers[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, slope, (mean, square) in zip(layers, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= 0.002 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, center, scale, layers)
    if len(check):
        out = _forward(layers, x[check])[1]

        def loss(temperature: float) -> float:
            p = np.clip(_sigmoid(out / temperature), 1e-6, 1 - 1e-6)
            return -(y[check] * np.log(p) + (1 - y[check]) * np.log(1 - p)).mean()

        model.temperature = float(min(np.geomspace(0.25, 8, 40), key=loss))
    return model


def score(docs: DataFrame, model: QualityModel | None, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and ``score``, the probability that the whole text is good.

    Null counts as empty; empty texts are scored like all others.  Without a model (there were no
    labels) every document scores 1, so nothing is rejected.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "__text"):
            found = pa.array(model.scores(texts) if model else np.ones(len(texts)))
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], found], names=out.names)

    out = docs.select(*keep).schema.add("score", "double")
    return docs.select(*keep, docs[text_col].alias("__text")).mapInArrow(run, out)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """A classifier fitted to at most ``sample`` documents with a quality label."""
    return train(draw(docs, labels.select("doc_id", F.col("quality").alias("label")), sample, by_label=False))


def predict_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted, which is 1 from ``threshold`` on."""
    found = score(docs, learn_quality(docs, labels))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, all columns, that the classifier does not reject."""
    model = learn_quality(docs, labels)
    rows = score(docs.select(F.struct("*").alias("row"), F.col("text")), model, keep=("row",))
    return rows.where(F.col("score") >= threshold).select("row.*")
