"""Severity of toxic language by cumulative-link ordinal regression.

One weight vector scores a text; ordered thresholds turn the score into the probability of
exceeding each grade, so all grades share what is learned about words. The expected severity is
the sum of those probabilities. Features are the distinct words of a text and their beginnings,
hashed, so inflected forms share evidence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_records
from quarry.llm.hashing import SubstringHasher, joined_bytes, runs

BUCKETS = 1 << 20
#: Lengths in bytes of the word beginnings that are features besides whole words.
BEGINNINGS = (4, 5, 6, 7, 8)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_IN_WORD = np.zeros(256, bool)
_IN_WORD[0x61:0x7B] = _IN_WORD[0x80:] = True


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) for each word and word beginning, repeats included."""
    data, text_ends = joined_bytes(texts, 0)
    data = _LOWER[data]
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)  # À to Þ
    data[1:][capital] += 0x20
    starts, ends = runs(_IN_WORD[data])
    text = np.searchsorted(text_ends, starts, side="right")
    hasher = SubstringHasher(data)
    rows, found = [text], [hasher.hash(starts, ends)]
    for length in BEGINNINGS:
        long = ends - starts > length
        rows.append(text[long])
        found.append(hasher.hash(starts[long], starts[long] + length) + np.uint64(length))
    return np.concatenate(rows), (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class SeverityModel:
    """Weights by feature (0 for unused ones) and the thresholds between grades, ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, texts: list[str | None]) -> np.ndarray:
        """Probability of exceeding each grade but the last: one row per text."""
        text, feature = features(texts)
        used = self.weights[feature] != 0
        pairs = np.unique(text[used] * BUCKETS + feature[used])
        score = np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -500, 500)))


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_columns: int,
                        ridge: float = 1e-4, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of P(grade > k) = sigmoid(weights · x - threshold k), where x has a
    1 in each (row, column) pair; accelerated gradient descent on the penalised likelihood."""
    n, top = len(grades), int(grades.max())
    above = (grades[:, None] > np.arange(top)).astype(float)
    weights = np.zeros(n_columns)
    rates = np.clip(above.mean(axis=0), 1 / (n + 1), n / (n + 1))
    thresholds = np.maximum.accumulate(np.log(1 / rates - 1))
    rate = [np.zeros(n_columns) + 1e-8, np.zeros(top) + 1e-8]
    for _ in range(steps):
        score = np.bincount(rows, weights[columns], n)
        error = 1 / (1 + np.exp(thresholds - score[:, None])) - above
        slopes = (np.bincount(columns, error.sum(axis=1)[rows], n_columns) / n + ridge * weights, -error.mean(axis=0))
        for total, slope in zip(rate, slopes):
            total += slope ** 2
        weights -= 0.3 * slopes[0] / np.sqrt(rate[0])
        thresholds = np.maximum.accumulate(thresholds - 0.3 * slopes[1] / np.sqrt(rate[1]))
    return weights, thresholds


def fit_severity_model(df: DataFrame, text_col: str = "text", grade_col: str = "grade", least_texts: int = 4,
                       least_effect: float = 2.0) -> SeverityModel | None:
    """Learn from rows with a text and a grade (0, 1, ...); the caller bounds their number.

    Spark counts in how many texts of each kind (grade 0, higher) every feature occurs. All
    features in at least ``least_texts`` texts whose shares of the two kinds differ by a factor of
    ``least_effect`` get a weight if that is more than two standard errors or no text of grade 0
    has them. None unless both kinds occur.
    """
    known = df.where(F.col(text_col).isNotNull() & F.col(grade_col).isNotNull())

    def count():
        held = np.zeros((2, BUCKETS), np.int64)
        texts_seen = [0, 0]

        def apply(grades, texts):
            text, feature = features(texts)
            pairs = np.unique(text * BUCKETS + feature)
            kind = (np.array(grades) > 0).astype(int)
            np.add.at(held, (kind[pairs // BUCKETS], pairs % BUCKETS), 1)
            texts_seen[0] += int((kind == 0).sum())
            texts_seen[1] += int(kind.sum())
            return []

        def finish():
            yield -1, texts_seen[0], texts_seen[1]
            for i in np.flatnonzero(held.any(axis=0)):
                yield int(i), int(held[0, i]), int(held[1, i])

        apply.finish = finish
        return apply

    counted = map_records(known, [grade_col, text_col], count, "feature int, low long, high long", max_chars=1_000_000)
    counted = counted.groupBy("feature").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
    counted = counted.where(F.col("low") + F.col("high") >= F.when(F.col("feature") < 0, 0).otherwise(least_texts))
    totals = known.agg(F.count_if(F.col(grade_col) == 0), F.count_if(F.col(grade_col) > 0)).first()
    if not all(totals):
        return None
    low, high = (F.col("low") + 0.5) / totals[0], (F.col("high") + 0.5) / totals[1]
    error = F.sqrt(1 / (F.col("low") + 0.5) + 1 / (F.col("high") + 0.5))
    effect = F.abs(F.log(high / low))
    telling = (effect >= math.log(least_effect)) & ((effect > 2 * error) | (F.col("low") == 0))
    chosen = np.array(sorted(r.feature for r in counted.where("feature >= 0").where(telling).select("feature").collect()), np.int64)

    def pick():
        def apply(grades, texts):
            text, feature = features(texts)
            at = np.searchsorted(chosen, feature).clip(max=max(len(chosen) - 1, 0))
            pairs = np.unique((text * BUCKETS + at)[chosen[at] == feature]) if len(chosen) else np.zeros(0, np.int64)
            cuts = np.searchsorted(pairs // BUCKETS, np.arange(len(texts) + 1))
            for n, grade in enumerate(grades):
                yield int(grade), (pairs[cuts[n]:cuts[n + 1]] % BUCKETS).tolist()
        return apply

    table = map_records(known, [grade_col, text_col], pick, "grade int, used array<int>", max_chars=1_000_000).toPandas()
    rows = np.repeat(np.arange(len(table)), table.used.map(len))
    columns = np.concatenate([np.asarray(u, np.int64) for u in table.used])
    fitted, thresholds = fit_cumulative_link(rows, columns, table.grade.to_numpy(), max(len(chosen), 1))
    weights = np.zeros(BUCKETS, np.float32)
    weights[chosen] = np.where(np.abs(fitted) < 0.02, 0, fitted)[:len(chosen)]
    return SeverityModel(weights, thresholds)


def predict_severity(df: DataFrame, model: SeverityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``severity`` (expected grade), ``grade`` (most probable) and ``toxic`` (whether a
    grade above 0 is more probable than not) of every text. Null and empty texts get severity 0
    and are never toxic; without a model that holds for every text."""
    id_type = df.schema[id_col].dataType.simpleString()

    def make():
        def apply(keys, texts):
            for key, text, exceeds in zip(keys, texts, model.exceeds(texts) if model else texts):
                if text and model:
                    shares = -np.diff(np.concatenate([[1.0], exceeds, [0.0]]))
                    yield key, float(exceeds.sum()), int(shares.argmax()), bool(exceeds[0] >= 0.5)
                else:
                    yield key, 0.0, 0, False
        return apply

    return map_records(df, [id_col, text_col], make, f"`{id_col}` {id_type}, severity double, grade int, toxic boolean",
                       max_chars=1_000_000)
