"""Language identification: averaged embeddings of hashed character n-grams and a linear softmax.

The model is trained by stochastic gradient descent on a bounded sample of labelled documents.
Its probabilities are calibrated on a part of the sample, and so is the score below which a
prediction should rather be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorpulse.llm.blocks import text_blocks
from sponsorpulse.llm.samples import draw, held_out

#: Training documents per language.
SAMPLE = 500
BUCKET_BITS = 15
DIMENSIONS = 16
EPOCHS = 8
RATE = 2.0
#: Words in the snippets that the model also learns from, so that it knows short texts.
SNIPPET = 6
UNKNOWN = "und"
#: Share of right predictions that rejection may cost.
REJECTED = 0.01

_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def ngrams(codes: np.ndarray) -> list[np.ndarray]:
    """Hash buckets of the 1-, 2- and 3-grams that end at each code point."""
    out, mixed = [], np.zeros(len(codes), np.uint32)
    for i, factor in enumerate(_FACTORS):
        shifted = np.zeros(len(codes), np.uint32)
        shifted[i:] = codes[: len(codes) - i] if i else codes
        mixed = (mixed ^ (shifted + np.uint32(i + 1))) * np.uint32(factor)
        out.append(((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
    return out


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Per bucket, what its embedding adds to each language's logit.
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        codes = [_codes(t) for t in texts]
        sizes = np.array([len(c) for c in codes])
        grams = ngrams(np.concatenate(codes))
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(sum(column[g] for g in grams), starts, dtype=np.float64) for column in np.ascontiguousarray(self.table.T)]
        return np.stack(sums, axis=1) / (len(_FACTORS) * sizes)[:, None] + self.bias

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)


def train(sample: list[tuple[str, str]], seed: int = 0) -> LanguageModel | None:
    """Fit a model to (text, language) pairs; without any there is no model."""
    sample = [(t, lang) for t, lang in sample if any(map(str.isalpha, t))]
    if not sample:
        return None
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in sample})
    n = len(languages)
    order = rng.permutation(len(sample))
    check = order[: len(order) // 5]
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights, bias = np.zeros((DIMENSIONS, n), np.float32), np.zeros(n, np.float32)

    def snippet(text: str) -> str:
        words = text.split()
        at = int(rng.integers(0, max(1, len(words) - SNIPPET)))
        return " ".join(words[at : at + int(rng.integers(1, SNIPPET + 1))])

    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(order[len(check) :]):
            text, lang = sample[i]
            for part in (text, snippet(text), snippet(text)):
                buckets, counts = np.unique(np.concatenate(ngrams(_codes(part))), return_counts=True)
                share = (counts / counts.sum()).astype(np.float32)
                pooled = share @ vectors[buckets]
                error = _softmax(pooled @ weights + bias)
                error[languages.index(lang)] -= 1
                vectors[buckets] -= rate * np.outer(share, weights @ error)
                weights -= rate * np.outer(pooled, error)
                bias -= 0.01 * rate * error
    model = LanguageModel(languages, vectors @ weights, bias)
    if len(check):
        # Calibrate on whole texts and snippets alike: the score must be honest for either.
        texts = [t for i in check for t in (sample[i][0], snippet(sample[i][0]))]
        truth = np.repeat([languages.index(sample[i][1]) for i in check], 2)
        logits = model.logits(texts)
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
        found = model.probabilities(texts)
        right = found.max(axis=1)[found.argmax(axis=1) == truth]
        model.reject_below = float(np.quantile(right, REJECTED)) if len(right) else 0.0
    return model


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, lang_pred, score and accepted.

    ``lang_pred`` is the likeliest language of the whole text, ``und`` if the text is null or has
    no letter; ``score`` is its probability, 0 for ``und``.  ``accepted`` is false for ``und`` and
    for scores below the calibrated threshold.  Without a model every document is ``und``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text"):
            lettered = np.array([model is not None and any(map(str.isalpha, t)) for t in texts])
            chances = model.probabilities(texts) if model else np.zeros((len(texts), 1))
            names = np.array(model.languages if model else [UNKNOWN], object)[chances.argmax(axis=1)]
            score = np.where(lettered, chances.max(axis=1), 0.0)
            accepted = lettered & (score >= (model.reject_below if model else 1))
            columns = [block.column(0), pa.array(np.where(lettered, names, UNKNOWN), pa.string()), pa.array(score), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = rows.select("doc_id").schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return rows.mapInArrow(run, schema)


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the languages in ``lang``, fitted to at most ``sample`` documents of each."""
    return train(draw(docs, docs.select("doc_id", F.col("lang").alias("label")), sample, by_label=True))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then predict all: identify's columns and held_out."""
    found = identify(docs, learn_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
