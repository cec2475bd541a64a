"""Severity of toxic language, predicted by an ordinal regression on sparse text features.

The model has one weight per feature, shared by all grades, and a threshold between
each two grades: P(grade > k) = sigmoid(weights * features - threshold k). Features are
the words of a text and their beginnings, so inflected forms are recognised as well.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.llm.batches import with_text_columns
from martforge.llm.stored import stored

# Labelled documents that the model is fitted on, for each of the two labels, chosen by hash.
FIT_DOCUMENTS = 10_000
# A feature must be in so many of them, and differ between the labels by so many standard errors.
LEAST_DOCUMENTS = 5
LEAST_DIFFERENCE = 6.0
MOST_FEATURES = 4_096
BEGINNINGS = (3, 4, 5)
LEAST_SEVERITY = 0.5
STEPS = 400
SHRINKAGE = 1e-4
CACHED_WORDS = 300_000

LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word, and its beginnings, marked as such."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


def _all_features(texts: pa.Array) -> list[pa.Array]:
    rows = [{f for w in set(LETTERS.findall((t or "").lower())) for f in word_features(w)} for t in texts.to_pylist()]
    return [pa.array([sorted(row) for row in rows], pa.list_(pa.string()))]


@dataclass
class SeverityModel:
    """Weights by feature and ascending thresholds between the grades."""

    weights: dict[str, float]
    thresholds: list[float]
    plain: set[str] = field(default_factory=set, repr=False)
    telling: dict[str, list[str]] = field(default_factory=dict, repr=False)

    def features(self, text: str | None) -> set[str]:
        """The features in a whole text that the model knows. Words are looked up once per worker."""
        words = set(LETTERS.findall((text or "").lower()))
        if len(self.plain) + len(self.telling) > CACHED_WORDS:
            self.plain.clear()
            self.telling.clear()
        for word in words:
            if word in self.plain or word in self.telling:
                continue
            known = [f for f in word_features(word) if f in self.weights]
            if known:
                self.telling[word] = known
            else:
                self.plain.add(word)
        return {f for word in words if word in self.telling for f in self.telling[word]}

    def severity(self, text: str | None) -> float:
        """Expected grade, from 0 to the number of thresholds."""
        score = sum(self.weights[f] for f in self.features(text))
        return float(sum(1 / (1 + np.exp(np.clip(t - score, -500, 500))) for t in self.thresholds))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient descent; rows hold the indexes of each document's features."""
    owner, column = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows).astype(np.int64)
    n_cuts = int(grades.max())
    above = grades[:, None] > np.arange(n_cuts)  # one yes-or-no question for each threshold
    weights, cuts = np.zeros(n_features), np.linspace(0, 1, n_cuts)
    moments = [np.zeros(n_features + n_cuts), np.zeros(n_features + n_cuts)]
    for step in range(1, STEPS + 1):
        scores = np.bincount(owner, weights[column], minlength=len(rows))
        wrong = 1 / (1 + np.exp(cuts - scores[:, None])) - above
        slope = np.bincount(column, wrong.sum(axis=1)[owner], minlength=n_features) / len(rows)
        slope = np.concatenate((slope + SHRINKAGE * weights, -wrong.mean(axis=0)))
        moments = [0.9 * moments[0] + 0.1 * slope, 0.999 * moments[1] + 0.001 * slope**2]
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, cuts = weights - move[:n_features], np.sort(cuts - move[n_features:])
    return weights, cuts


def _known_features(model: SeverityModel, texts: pa.Array) -> list[pa.Array]:
    return [pa.array([sorted(model.features(t)) for t in texts.to_pylist()], pa.list_(pa.string()))]


def fit_severity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> SeverityModel | None:
    """A model from documents labelled 0 or 1, of which at most FIT_DOCUMENTS each are used.

    The labels do not tell how toxic a document is, so toxic ones are graded by how many
    telling features they have: up to the median 1, beyond it 2. None if a label is
    missing altogether or nothing tells them apart.
    """
    features = with_text_columns(labelled, text, StructType.fromDDL("features array<string>"), _all_features)
    counts = (
        features.select(F.explode("features").alias("feature"), F.col(toxic).cast("int").alias("toxic"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    )
    totals = labelled.agg(F.sum(F.col(toxic).cast("int")).alias("bad"), F.count(F.lit(1)).alias("n")).first()
    bad, good = totals["bad"] or 0, totals["n"] - (totals["bad"] or 0)
    if not bad or not good:
        return None
    share = F.col("n") / (bad + good)
    error = F.sqrt(share * (1 - share) * (1 / bad + 1 / good))
    difference = (F.col("bad") / bad - (F.col("n") - F.col("bad")) / good) / error
    chosen = (
        counts.where((F.col("n") >= LEAST_DOCUMENTS) & (share < 1))
        .withColumn("difference", difference)
        .where(F.abs("difference") >= LEAST_DIFFERENCE)
        .orderBy(F.desc(F.abs("difference")), "feature")
        .limit(MOST_FEATURES)
        .collect()
    )
    if not chosen:
        return None
    place = {row["feature"]: i for i, row in enumerate(chosen)}
    tells = {row["feature"] for row in chosen if row["difference"] > 0}
    found = with_text_columns(
        labelled, text, StructType.fromDDL("features array<string>"),
        partial(_known_features, SeverityModel(dict.fromkeys(place, 0.0), [])),
    ).select(toxic, "features").collect()
    marks = np.array([len(tells.intersection(row["features"])) for row in found])
    is_toxic = np.array([row[toxic] == 1 for row in found])
    grades = np.where(is_toxic, 1 + (marks > np.median(marks[is_toxic])), 0)
    rows = [np.array([place[f] for f in row["features"]], np.int64) for row in found]
    weights, cuts = fit_ordinal(rows, grades, len(place))
    return SeverityModel({f: float(weights[i]) for f, i in place.items()}, cuts.tolist())


def _severity(model: SeverityModel, texts: pa.Array) -> list[pa.Array]:
    return [pa.array([model.severity(text) for text in texts.to_pylist()], pa.float64())]


def labelled_sample(df: DataFrame, labels: DataFrame, key: str, text: str, toxic: str) -> DataFrame:
    """Texts and labels of at most FIT_DOCUMENTS documents for each label."""
    order = F.xxhash64(key)
    some = [
        labels.where(F.col(toxic) == label).select(key, toxic).distinct().orderBy(order, key).limit(FIT_DOCUMENTS)
        for label in (0, 1)
    ]
    # At most 2 * FIT_DOCUMENTS ids, so no text is shuffled.
    return stored(df.select(key, text).join(F.broadcast(some[0].union(some[1])), key).select(text, toxic), "labelled")


def score_toxicity(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> DataFrame:
    """df with `severity`, the expected grade of each whole text, and `is_toxic`.

    labels: key and a toxic column of 0, 1 or NULL, which is ignored. NULL and empty texts
    have no features and get the severity of a text without any; if no model can be
    fitted, every severity is 0. Existing columns of these names are replaced.
    """
    model = fit_severity(labelled_sample(df, labels, key, text, toxic), text, toxic)
    if model is None:
        scored = df.withColumn("severity", F.lit(0.0))
    else:
        scored = with_text_columns(df, text, StructType.fromDDL("severity double"), partial(_severity, model))
    return scored.withColumn("is_toxic", F.col("severity") >= LEAST_SEVERITY)
