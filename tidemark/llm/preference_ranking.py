"""Document quality learned from preferences: every good document should outrank every bad one.

The Bradley-Terry model gives each document a score, a weighted sum of simple measures of
its text, and takes the difference of two scores as the log-odds that the first document is
the preferred one. A score quantile then separates documents to keep from the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

# Printable ASCII characters that are neither letters nor digits; each is one measure.
MARKS = np.frombuffer(rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~""", np.uint8)
N_MEASURES = len(MARKS) + 8


def text_measures(text: str | None) -> np.ndarray:
    """Measures of a whole text: shares of character kinds, repetition and length.

    Square roots spread the small shares that matter. All zero for a text without a word.
    """
    words = (text or "").split()
    if not words:
        return np.zeros(N_MEASURES)
    raw = text.encode()
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    lines = [x for x in text.split("\n") if x.strip()]
    n = len(words)
    return np.concatenate([np.sqrt(seen[MARKS]), [
        np.sqrt(seen[65:91].sum()), np.sqrt(seen[48:58].sum()), np.sqrt(seen[128:].sum()),
        np.sqrt(sum(map(eq, words, words[1:])) / n), len(set(words)) / n,
        np.sqrt(1 - len(set(lines)) / len(lines)), np.log1p(n) / 10, min(len(raw) / n, 50) / 10]])


@dataclass
class PreferenceModel:
    """Weights of the measures, and the score at which the better documents begin."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(N_MEASURES))
    threshold: float = 0.0
    cut: float = 0.3  # what a document exactly at the threshold scores

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Scores from 0 to 1, higher for better texts; ``cut`` or more means to keep one."""
        raw = np.array([text_measures(t) for t in texts]).reshape(-1, N_MEASURES) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw, -50, 50)) * (1 - self.cut) / self.cut)


def _total(rows: DataFrame, size: int, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """Sum of ``size`` numbers over all rows; ``add(total, labels, measures)`` takes in one batch."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                add(total, batch["quality"].to_numpy(), np.stack(batch["measures"].to_numpy()))
        yield pd.DataFrame({"total": [total.tobytes()]})

    return rows.mapInPandas(part, "total binary").rdd.map(lambda r: np.frombuffer(r.total)).treeReduce(np.add)


def fit_weights(rows: DataFrame, penalty: float = 1e-4) -> np.ndarray:
    """Minimise the mean logistic loss of ``weights @ (good - bad)`` over all pairs, by Newton's method.

    ``rows`` has ``quality, measures``. What a document adds depends on the other label's documents
    only through their scores. These are counted in steps of 1/32, so each round reads every
    document twice and never forms a pair. Scores 32 or more from the middle count as 32.
    """
    bins, d = 2048, N_MEASURES
    at = (np.arange(bins) - bins // 2) / 32
    weights, middle = np.zeros(d), np.zeros(d)

    def places(measures: np.ndarray) -> np.ndarray:
        return np.clip(np.rint((measures - middle) @ weights * 32) + bins // 2, 0, bins - 1).astype(int)

    def add_places(total: np.ndarray, labels: np.ndarray, measures: np.ndarray) -> None:
        np.add.at(total.reshape(2, bins, d + 1), (labels, places(measures)),
                  np.column_stack([np.ones(len(labels)), measures - middle]))

    for _ in range(30):
        found = _total(rows, 2 * bins * (d + 1), add_places).reshape(2, bins, d + 1)
        (n_bad, bad), (n_good, good) = ((x[:, 0] / x[:, 0].sum(), x[:, 1:] / x[:, 0].sum()) for x in found)
        wrong = 1 / (1 + np.exp(at[:, None] - at))  # how far a good document (row) fails to outrank a bad one
        slope = penalty * weights - (wrong @ n_bad) @ good + (n_good @ wrong) @ bad
        bend = wrong * (1 - wrong)
        share = np.stack([n_good @ bend, bend @ n_bad]) / found[:, :, 0].sum(axis=1)[:, None]

        def add_squares(total: np.ndarray, labels: np.ndarray, measures: np.ndarray, share=share) -> None:
            x = measures - middle
            total += ((x * share[labels, places(measures)][:, None]).T @ x).ravel()

        cross = good.T @ bend @ bad
        curve = _total(rows, d * d, add_squares).reshape(d, d) - cross - cross.T + penalty * np.eye(d)
        step = np.linalg.solve(curve, slope)
        step *= min(1.0, 5.0 / max(np.linalg.norm(step), 1e-12))
        weights = weights - step
        middle = middle + found[:, :, 1:].sum(axis=(0, 1)) / found[:, :, 0].sum()
        if np.abs(step).max() < 1e-3:
            break
    return weights


def fit_preferences(docs: DataFrame, labels: DataFrame) -> PreferenceModel:
    """Learn the ranking from all labelled documents.

    ``docs`` needs ``doc_id, text``; ``labels`` has ``doc_id, quality`` with 1 for preferred
    documents and 0 for others. Only sums over the documents reach the driver. The threshold is the
    score that rejects as many of the labelled documents as are labelled 0.
    Without documents of both labels, every document gets the same score and is kept.
    """
    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return pd.Series([text_measures(t) for t in texts])

    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    # Measures are short, so that no text is shuffled.
    rows = stored(docs.select("doc_id", measures("text").alias("measures")).join(known, "doc_id")
                  .select("quality", "measures"), "text-measures")
    totals = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    if len(totals) < 2:
        return PreferenceModel()
    weights = fit_weights(rows)

    @F.pandas_udf("double")
    def raw_score(found: pd.Series) -> pd.Series:
        return pd.Series(np.stack(found.to_numpy()) @ weights if len(found) else [], dtype=float)

    last = totals[0] - 1  # place of the last rejected document in ascending order
    ends = (rows.select(raw_score("measures").alias("score")).sort("score").rdd.zipWithIndex()
            .filter(lambda x: last <= x[1] <= last + 1).map(lambda x: x[0].score).collect())
    return PreferenceModel(weights, float(np.mean(ends)))


def score_documents(docs: DataFrame, model: PreferenceModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every document, from its whole text alone.

    All other columns and rows stay as they are; NULL and empty texts are scored too.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return docs.withColumn("quality_score", score("text"))
