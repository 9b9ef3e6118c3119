"""Document quality by a byte-level convolutional network.

Filters over eight neighbouring bytes slide over the whole text in overlapping
chunks.  Each filter's strongest response in a chunk is kept; the greatest and
the mean of these over all chunks enter one logistic output.  The mean tells
what most chunks lack, which is how repetitive text shows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType

from fleetscope.llm.tables import place

#: Bytes that a filter sees, number of filters, and bytes by which chunks advance.
WIDTH, FILTERS, CHUNK = 8, 16, 256
#: Labelled documents for training, about this many, drawn by their ids.
TRAINING_DOCS = 3000
EPOCHS, RATE, DECAY = 12, 0.02, 1e-5


def padded(text: bytes) -> np.ndarray:
    """A text between zero bytes, so that filters see its edges and an empty
    text has a response."""
    return np.frombuffer(b"\0" + text + bytes(WIDTH), np.uint8)


class QualityNetwork:
    """``taps[j, byte]`` is what a byte at place j adds to every filter."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.taps = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = random.normal(0, 0.1, 2 * FILTERS)
        self.offset = 0.0

    def freeze(self) -> None:
        """Adds the taps of neighbouring bytes up in advance."""
        self.pairs = (self.taps[0::2, :, None] + self.taps[1::2, None, :]).reshape(WIDTH // 2, 1 << 16, FILTERS)

    def responses(self, data: np.ndarray) -> np.ndarray:
        n = len(data) - WIDTH + 1
        pairs = data[:-1].astype(np.int32) << 8 | data[1:]
        total = self.pairs[0][pairs[:n]]
        for j in range(1, WIDTH // 2):
            total += self.pairs[j][pairs[2 * j:2 * j + n]]
        return total

    def features(self, text: bytes) -> np.ndarray:
        """Greatest and mean chunk maximum of each filter over all of a text.
        Long texts pass in pieces of whole chunks."""
        data, top, total, chunks = padded(text), np.full(FILTERS, -np.inf), np.zeros(FILTERS), 0
        places = len(data) - WIDTH + 1
        for at in range(0, places, CHUNK * 256):
            piece = self.responses(data[at:at + CHUNK * 256 + WIDTH - 1])
            maxima = np.maximum.reduceat(piece, np.arange(0, len(piece), CHUNK), axis=0)
            top = np.maximum(top, maxima.max(0))
            total += maxima.sum(0, dtype=float)
            chunks += len(maxima)
        return np.maximum(np.concatenate([top, total / chunks]) + np.tile(self.bias, 2), 0)

    def probability(self, text: bytes) -> float:
        z = self.features(text) @ self.weights + self.offset
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def strongest(self, data: np.ndarray) -> tuple:
        """The greatest response of each filter in each chunk, and where in
        ``data`` its bytes start."""
        maxima, starts = [], []
        for at in range(0, len(data) - WIDTH + 1, CHUNK * 256):
            piece = self.responses(data[at:at + CHUNK * 256 + WIDTH - 1])
            missing = np.full((-len(piece) % CHUNK, FILTERS), -np.inf, np.float32)
            chunks = np.concatenate([piece, missing]).reshape(-1, CHUNK, FILTERS)
            place = chunks.argmax(1)
            maxima.append(np.take_along_axis(chunks, place[:, None], 1)[:, 0])
            starts.append(at + CHUNK * np.arange(len(chunks))[:, None] + place)
        return np.concatenate(maxima), np.concatenate(starts)

    def train(self, texts: list, labels: list, seed: int = 5) -> None:
        """Gradient descent with Adam steps on groups of whole documents.  Only
        the bytes at a filter's strongest responses receive a gradient."""
        random = np.random.default_rng(seed)
        texts = [padded(t) for t in texts]
        params = [self.taps, self.bias, self.weights]
        means, squares = [np.zeros(p.shape) for p in params], [np.zeros(p.shape) for p in params]
        share = min(max(float(np.mean(labels)), 0.01), 0.99)
        self.offset = float(np.log(share / (1 - share)))
        filters, step, size = np.arange(FILTERS), 0, 32
        for epoch in range(EPOCHS):
            order = random.permutation(len(texts))
            for first in range(0, len(order), size):
                grads = [np.zeros(p.shape) for p in params]
                drift = 0.0
                self.freeze()
                for k in order[first:first + size]:
                    maxima, starts = self.strongest(texts[k])
                    top = maxima.argmax(0)
                    raw = np.concatenate([maxima.max(0), maxima.mean(0)]) + np.tile(self.bias, 2)
                    active = np.maximum(raw, 0)
                    miss = 1 / (1 + np.exp(-np.clip(active @ self.weights + self.offset, -30, 30))) - labels[k]
                    drift += miss
                    grads[2] += miss * active
                    back = miss * self.weights * (raw > 0)
                    grads[1] += back[:FILTERS] + back[FILTERS:]
                    spread = np.repeat(back[None, FILTERS:] / len(maxima), len(maxima), 0)
                    spread[top, filters] += back[:FILTERS]
                    for j in range(WIDTH):
                        np.add.at(grads[0][j], (texts[k][starts + j], filters[None, :]), spread)
                step += 1
                rate = RATE * (1 - epoch / EPOCHS) + RATE / 20
                for p, g, m, s in zip(params, grads, means, squares):
                    g = g / size + DECAY * p
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    p -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)).astype(p.dtype)
                self.offset -= rate * drift / size
        del self.pairs  # sums of taps from before the last step


def train_network(docs: DataFrame, labels: DataFrame) -> QualityNetwork:
    """A network from ``labels`` (doc_id, quality: 1 good, 0 bad) of ``docs``
    (doc_id, text).  About ``TRAINING_DOCS`` labels are drawn first, so only
    texts that are learned from leave their tasks.  Without labels the network
    is untrained and says 0.5 of every text."""
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    drawn = known.where(place(F.col("doc_id")) < TRAINING_DOCS / max(1, known.count())).limit(2 * TRAINING_DOCS)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    sample = (docs.select("doc_id", text).join(F.broadcast(drawn), "doc_id").select("text", "quality")
              .limit(2 * TRAINING_DOCS).toArrow().sort_by([("text", "ascending"), ("quality", "ascending")]))
    network = QualityNetwork()
    if len(sample):
        network.train([t.encode() for t in sample["text"].to_pylist()], sample["quality"].to_pylist())
    else:
        network.weights[:] = 0
    return network


def quality(network: QualityNetwork):
    """Column function: the probability that a whole text is good.  A null text
    counts as empty."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        if not hasattr(network, "pairs"):
            network.freeze()
        return pd.Series([network.probability(t.encode() if t else b"") for t in texts], dtype=float)

    return score


def score_quality(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``docs`` with ``quality_score``; learns from those labels (doc_id,
    quality) for whose doc_id ``training`` holds.  Other columns stay."""
    network = train_network(docs, labels.where(training))
    return docs.withColumn("quality_score", quality(network)(F.col("text").cast("string")))
