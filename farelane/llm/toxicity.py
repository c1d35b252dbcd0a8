"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.common import packed, unpacked

ORDERS = (4, 5, 6, 7)
BUCKETS = 1 << 18
#: The classifier's weights are fitted on a random sample of about this many
#: labelled texts at most; the log-count ratios come from all of them.
FIT_ROWS = 8_000
#: The n-grams whose log-count ratios are surest take part: this many at most,
#: each at least so many standard errors from zero.
FEATURES, MIN_Z = 4096, 3.0


def grams(text: str | None) -> np.ndarray:
    """The distinct hashed character n-grams of a text, lower-cased."""
    chars = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = chars.astype(np.uint64)
    rolled, parts = chars, []
    for n in range(2, max(ORDERS) + 1):
        if len(chars) < n:
            break
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[n - 1:]
        if n in ORDERS:
            mixed = rolled * np.uint64(0xD6E8FEB86659FD93)
            parts.append((mixed >> np.uint64(46)).astype(np.int64))
    if not parts:
        return np.empty(0, np.int64)
    found = np.concatenate(parts)
    # Of equal buckets only the one written last survives: distinct without a sort.
    order = np.arange(len(found), dtype=np.int32)
    last = np.empty(BUCKETS, np.int32)
    last[found] = order
    return found[last[found] == order]


@dataclass
class ToxicityModel:
    """A weight for each n-gram bucket (most are zero) and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        margins = np.array([self.weights[grams(text)].sum(dtype=np.float64) for text in texts])
        return 1 / (1 + np.exp(-np.clip(margins + self.intercept, -30, 30)))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``(bucket, clean, toxic)``: how many texts of each class hold an n-gram
    of the bucket.  Each task sums its own texts before anything is shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                sums[label, grams(text)] += 1
        some = np.flatnonzero(sums.any(axis=0))
        yield pd.DataFrame({"bucket": some, "clean": sums[0, some], "toxic": sums[1, some]})

    return (labelled.mapInPandas(count, "bucket long, clean long, toxic long")
            .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, values: np.ndarray,
                steps: int = 400, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression over present features, each with its own value;
    gradient steps with running means (Adam) from zero weights."""
    flat = np.concatenate([*rows, np.empty(0, np.int32)])
    doc = np.repeat(np.arange(len(rows), dtype=np.int32), [len(row) for row in rows])
    weights, scaled = np.zeros(len(values) + 1), values[flat]
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margins = np.bincount(doc, weights[flat] * scaled, len(rows)) + weights[-1]
        errors = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels
        slope = np.append(np.bincount(flat, errors[doc] * scaled, len(values)) / len(rows), errors.mean())
        slope[:-1] += ridge * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1] * values, float(weights[-1])


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from texts labelled 0 or 1; rows without a label are left out.

    The log-count ratio of every n-gram is taken over all labelled texts.  Those
    that tell the classes apart become features with the ratio as their value,
    and a logistic regression weighs them on a sample of about
    ``fit_rows`` texts at most.  With one class only, every text gets that class's share.
    """
    rows = (labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{label_col}`").cast("int").alias("label"))
            .where("label IN (0, 1)"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    prior = float(np.log((toxic + 0.5) / (clean + 0.5)))
    weights = np.zeros(BUCKETS, np.float32)
    if not clean or not toxic:
        return ToxicityModel(weights, prior)
    # At most one row for each of the fixed number of buckets.
    counts = gram_counts(rows).toPandas()
    p, q = (counts["toxic"] + 1) / (toxic + 2), (counts["clean"] + 1) / (clean + 2)
    ratio = np.log(p / q)
    error = np.sqrt((1 - p) / (p * (toxic + 2)) + (1 - q) / (q * (clean + 2)))
    sure = (ratio.abs() / error).to_numpy()
    chosen = np.sort(np.argsort(-sure, kind="stable")[:min(FEATURES, (sure >= MIN_Z).sum())])
    buckets, values = counts["bucket"].to_numpy()[chosen], ratio.to_numpy()[chosen]
    place = np.full(BUCKETS, -1, np.int64)
    place[buckets] = np.arange(len(buckets))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([(found := place[grams(text)])[found >= 0].astype(np.int32) for text in texts])

    sample = (rows.sample(min(1.0, fit_rows / (clean + toxic)), seed=1)
              .select("label", features("text").alias("found")).toPandas())
    fitted, bias = fit_weights([np.asarray(x, np.int32) for x in sample["found"]],
                               sample["label"].to_numpy(np.float64), values)
    weights[buckets] = fitted
    return ToxicityModel(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Every input row with ``score``: 0 to 1, higher when label 1 is likelier.

    Whole texts are read.  Null and empty texts get the score of a text without
    telling n-grams.  An input column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight for each bucket: 1 MB

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)))

    return unpacked(packed(docs, text=text_col), {"score": score("text")})
