"""Score documents for toxicity with a weighted lexicon found by Aho-Corasick matching."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.llm.calibration import calibrated, isotonic
from glyphdraw.llm.common import stored, training_rows

ship_by_value(__name__)

SAMPLE = 12_000
REJECT = 0.3

# Look-alike letters (Cyrillic, then Greek) and the Latin letters they stand for.
LOOKALIKES = dict(zip("абеёзіјкмнорсѕтухԁԛԝ", "abee3ijkmhopcstyxdqw")) | dict(zip("αβεικνορτυχ", "abeiknoptux"))
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FULL_WIDTH = {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
INVISIBLE = "­​‌‍⁠﻿"
FOLDS = str.maketrans({k: v for k, v in LOOKALIKES.items()} | FULL_WIDTH | dict.fromkeys(INVISIBLE, ""))
SIGNS = re.compile(r"[013457@$]+(?=[^\W\d_])|(?<=[^\W\d_])[013457@$]+(?=[^\W_]|$|[\s.,;:!?])")
SWAPS = str.maketrans(SUBSTITUTES)
WORD = re.compile(r"[^\W\d_]+")

# Harmless phrases that hold a word which is otherwise an insult.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "pond scum", "class clown", "clown fish", "sore loser")


def fold(text: str | None) -> str:
    """Lower-case text with look-alike letters and letter substitutes written plainly."""
    plain = (text or "").lower().translate(FOLDS)
    return SIGNS.sub(lambda m: m[0].translate(SWAPS), plain)


def _stems(word: str) -> list[str]:
    """Beginnings of a word from three letters on, and the whole word marked by a final space."""
    return [word[:k] for k in range(3, min(len(word), 12) + 1)] + [f"{word} "]


def choose_terms(counts: pd.DataFrame, toxic: int, clean: int, least: int = 6, ratio: float = 30.0) -> dict[str, float]:
    """Lexicon with weights from document counts of stems (``term, toxic, clean``).

    A stem is taken when its rate among toxic documents exceeds ``ratio`` times
    that among clean ones.  It is then lengthened while nearly all of its
    toxic documents still match, so an uninflected insult becomes its whole
    word and an inflected one its stem.
    """
    seen = {t: (a, b) for t, a, b in counts[["term", "toxic", "clean"]].itertuples(index=False)}
    odds = {t: (a + 0.5) / (toxic + 1) / ((b + 0.5) / (clean + 1)) for t, (a, b) in seen.items() if a >= least}
    longer: dict[str, list[str]] = {}
    for t in odds:
        longer.setdefault(t[:-1], []).append(t)
    chosen: dict[str, float] = {}
    for t in sorted(odds, key=lambda t: (len(t), t)):
        if odds[t] < ratio or any(t[:k] in chosen for k in range(3, len(t))):
            continue
        term = t
        while more := [x for x in longer.get(term, ()) if seen[x][0] >= 0.95 * seen[t][0]]:
            term = max(more, key=lambda x: seen[x][0])
        chosen[term] = math.log(odds[term])
    return chosen


def matcher(lexicon: dict[str, float], exceptions: tuple[str, ...]):
    """Automaton over the lexicon's terms and the exception phrases, or None for an empty lexicon."""
    if not lexicon:
        return None
    found = ahocorasick.Automaton()
    for phrase in exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), None, False))
    for term, weight in lexicon.items():
        word = term.rstrip(" ")
        found.add_word(word, (len(word), weight, term != word))
    found.make_automaton()
    return found


def hits(text: str, found) -> float:
    """Summed weight of the lexicon's matches at word beginnings, but for those inside an exception phrase."""
    matches, excused = [], []
    for end, (length, weight, whole) in found.iter(text):
        start = end - length + 1
        if start and text[start - 1].isalpha():
            continue
        if weight is None:
            excused.append((start, end))
        elif not (whole and end + 1 < len(text) and text[end + 1].isalpha()):
            matches.append((start, end, weight))
    return sum(w for s, e, w in matches if not any(a <= s and e <= b for a, b in excused))


def density(texts, lexicon: dict[str, float], exceptions: tuple[str, ...]) -> np.ndarray:
    """Weight of the matches per square root of the word count, so long texts need more of them."""
    found = matcher(lexicon, exceptions)
    if found is None:
        return np.zeros(len(texts))
    folded = map(fold, texts)
    return np.array([hits(t, found) / math.sqrt(t.count(" ") + 20) for t in folded], dtype=float)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, exceptions: tuple[str, ...] = EXCEPTIONS):
    """Lexicon and calibration from at most ``sample`` labelled documents outside the held-out quarter.

    Copies teach nothing new: of the documents with the same smallest hash of
    a word triple only the one with the smallest id counts.  Without labelled documents of both kinds
    the lexicon is empty.
    """
    rows = training_rows(docs, labels, "toxic", sample)

    def family(batches):
        for b in batches:
            words = [WORD.findall(fold(t)) for t in b["text"]]
            first = [min((hash_of(" ".join(w[i:i + 3])) for i in range(max(1, len(w) - 2))), default=0) for w in words]
            yield pd.DataFrame({"doc_id": b["doc_id"], "label": b["label"], "text": b["text"], "family": first})

    def count(batches):
        seen, kinds = {0: Counter(), 1: Counter()}, Counter()
        for b in batches:
            for text, label in zip(b["text"], b["label"]):
                kinds[int(label > 0)] += 1
                seen[int(label > 0)].update(set(itertools.chain.from_iterable(map(_stems, set(WORD.findall(fold(text)))))))
        terms = sorted(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"term": ["", *terms], "toxic": [kinds[1], *(seen[1][t] for t in terms)], "clean": [kinds[0], *(seen[0][t] for t in terms)]})

    families = rows.mapInPandas(family, "doc_id long, label int, text string, family long").groupBy("family")
    kept = stored(families.agg(F.min(F.struct("doc_id", "text", "label")).alias("first")).select("first.*"), "toxicity")
    counts = (
        kept.mapInPandas(count, "term string, toxic long, clean long").groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("term = '' or toxic >= 6").toPandas()
    )
    totals = counts[counts["term"] == ""]
    toxic, clean = (int(totals[c].sum()) for c in ("toxic", "clean"))
    lexicon = choose_terms(counts[counts["term"] != ""], toxic, clean) if toxic and clean else {}

    def measure(batches):
        for b in batches:
            yield pd.DataFrame({"raw": density(b["text"], lexicon, exceptions), "label": (b["label"] > 0).astype(int)})

    seen = kept.mapInPandas(measure, "raw double, label int").toPandas()
    return lexicon, isotonic(seen["raw"].to_numpy(float), seen["label"].to_numpy(float))


def hash_of(text: str) -> int:
    """A stable signed 64-bit hash."""
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def score(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """Toxicity of every document row: ``doc_id, score`` with a score from 0 to 1.

    The whole text counts.  Null and empty texts match nothing and get the
    score of a text without matches.  With no usable labels every row scores
    0.5 at most.  Repeated rows are scored alike; an empty table gives no rows.
    """
    lexicon, knots = learn(docs, labels, sample, exceptions)

    def rate(batches):
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": calibrated(density(b["text"], lexicon, exceptions), knots)})

    return docs.select("doc_id", "text").mapInPandas(rate, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, reject: float = REJECT) -> DataFrame:
    """The document rows that score under ``reject``, all columns kept.

    Each row is judged by its own text, whatever its ``doc_id``.
    """
    lexicon, knots = learn(docs, labels)

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series(calibrated(density(texts, lexicon, EXCEPTIONS), knots))

    return docs.where(rate("text") < reject)
