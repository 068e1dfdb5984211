"""Score document quality with random Fourier features, ridge regression and isotonic calibration."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.llm.calibration import calibrated, isotonic
from glyphdraw.llm.common import stored, training_rows, utf8

ship_by_value(__name__)

SAMPLE = 12_000
COMPONENTS = 384
ACCEPT = 0.7

_CLASSES = np.array([
    0 if chr(c).islower() else 1 if chr(c).isupper() else 2 if chr(c).isdigit() else 3 if chr(c) in " \t" else 4 if chr(c) in "\r\n"
    else 5 if chr(c) in ".,;:'\"?!-()" else 6 for c in range(128)] + [7] * 128)


def statistics(text: str | None) -> list[float]:
    """Measurements of one text; an empty one gives zeros.

    Lengths are logarithms, repetition is measured on words, word pairs and
    lines and by how well the text compresses, and the rest are shares of
    character classes and of words with odd shapes.
    """
    data = utf8(text)
    words = (text or "").split()
    if not words:
        return [0.0] * 24
    n, size = len(words), len(data)
    shares = np.bincount(_CLASSES[np.frombuffer(data, np.uint8)], minlength=8) / size
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    lines = [x for x in text.split("\n") if x]
    bare = sum(1 for w in counts if not w[-1].isalnum())
    stops = sum(1 for w in words if w[-1] in ".!?")
    top = counts.most_common(3)
    return [
        math.log1p(n), math.log1p(size), size / n / 10, len(counts) / n, math.log(len(counts)) / math.log(n + 1), pairs / n,
        top[0][1] / n, sum(c for _, c in top) / n, len(set(lines)) / max(1, len(lines)), math.log1p(n / max(1, len(lines))),
        len(zlib.compress(data, 1)) / (size + 20), bare / len(counts), stops / n, sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(1 for w in counts if w[0].isupper()) / len(counts), sum(1 for w in counts if len(w) == 1) / len(counts), *shares.tolist(),
    ]


def fourier(x: np.ndarray, centre: np.ndarray, scale: np.ndarray, width: float, components: int) -> np.ndarray:
    """Cosine features whose inner products approximate a Gaussian kernel of ``width``, with the plain statistics and a constant."""
    rng = np.random.default_rng(7)
    z = np.clip((x - centre) / scale, -6, 6)
    waves = rng.normal(size=(x.shape[1], components)) / width
    return np.hstack([np.sqrt(2 / components) * np.cos(z @ waves + rng.uniform(0, 2 * np.pi, components)), z, np.ones((len(x), 1))])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, components: int = COMPONENTS, width: float = 5.0, ridge: float = 0.3):
    """Model from at most ``sample`` labelled documents outside the held-out quarter.

    Each partition adds up its share of the normal equations, and only these
    sums reach the driver.  A fifth of the sample stays out of them and sets
    the calibration.  Without labelled documents the result is None.
    """
    def measure(batches):
        for b in batches:
            yield pd.DataFrame({"x": [statistics(t) for t in b["text"]], "label": (b["label"] > 0).astype(float), "part": b["doc_id"].map(lambda d: zlib.crc32(b"%d" % d) // 4 % 5)})

    rows = stored(training_rows(docs, labels, "quality", sample).mapInPandas(measure, "x array<double>, label double, part long").coalesce(8), "quality")
    moments = rows.select(F.posexplode("x"), F.lit(1)).groupBy("pos").agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("spread")).orderBy("pos").collect()
    if not moments:
        return None
    frame = (np.array([m.mean for m in moments]), np.array([m.spread for m in moments]) + 1e-6, width, components)

    def add_up(batches):
        total = None
        for b in batches:
            b = b[b["part"] > 0]
            if len(b):
                f = np.hstack([fourier(np.vstack(b["x"]), *frame), b["label"].to_numpy()[:, None]])
                total = f.T @ f if total is None else total + f.T @ f
        if total is not None:
            yield pd.DataFrame({"sums": [total.ravel()]})

    gram = sum((np.array(r.sums) for r in rows.mapInPandas(add_up, "sums array<double>").toLocalIterator()), np.zeros(1))
    if gram.size == 1:
        return None
    side = math.isqrt(gram.size)
    gram = gram.reshape(side, side)
    weights = np.linalg.solve(gram[:-1, :-1] + ridge * np.eye(side - 1), gram[:-1, -1])

    def rate(batches):
        for b in batches:
            b = b[b["part"] == 0]
            if len(b):
                yield pd.DataFrame({"raw": fourier(np.vstack(b["x"]), *frame) @ weights, "label": b["label"]})

    seen = rows.mapInPandas(rate, "raw double, label double").toPandas()
    return frame, weights, isotonic(seen["raw"].to_numpy(float), seen["label"].to_numpy(float))


def score(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Quality of every document row: ``doc_id, score`` with a score from 0 to 1.

    The whole text counts and nothing else does.  Null and empty texts have
    all statistics zero and are scored like any other row.  Without labelled
    documents every score is 0.5.  Repeated rows are scored alike; an empty
    table gives no rows.
    """
    model = learn(docs, labels, sample)

    def rate(batches):
        for b in batches:
            if model is None or not len(b):
                yield pd.DataFrame({"doc_id": b["doc_id"], "score": np.full(len(b), 0.5)})
                continue
            frame, weights, knots = model
            raw = np.concatenate([
                fourier(np.array([statistics(t) for t in b["text"][i:i + 1000]]), *frame) @ weights for i in range(0, len(b), 1000)])
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": calibrated(raw, knots)})

    return docs.select("doc_id", "text").mapInPandas(rate, "doc_id long, score double")
