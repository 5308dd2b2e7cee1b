"""Classes as normal distributions: fitted by one aggregate, applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squared distance that one in a thousand values of a normal distribution in four dimensions exceeds.
FAR = 18.47
# The logarithm of a likelihood so small that it no longer tells classes apart.
LEAST = -1e300


@dataclass(frozen=True)
class NormalClass:
    """A class's share of the rows, its mean and the inverse and log-determinant of its covariance."""

    name: str
    share: float
    mean: np.ndarray
    inverse: np.ndarray
    log_det: float

    def distance(self, features: Sequence[str]) -> Column:
        """Squared Mahalanobis distance from the mean."""
        off = [F.col(c) - F.lit(float(m)) for c, m in zip(features, self.mean)]
        pairs = combinations_with_replacement(range(len(features)), 2)
        return reduce(lambda a, b: a + b, [off[i] * off[j] * F.lit(float(self.inverse[i, j] * (1 if i == j else 2)))
                                           for i, j in pairs])

    def log_likelihood(self, features: Sequence[str]) -> Column:
        fixed = float(np.log(self.share) - self.log_det / 2)
        return F.greatest(F.lit(fixed) - self.distance(features) / 2, F.lit(LEAST))


def fit_classes(df: DataFrame, label: str, features: Sequence[str]) -> list[NormalClass]:
    """Mean and covariance of every class, from one aggregate; classes with too few rows for a covariance are left out.

    A trace of the average variance is added to each measure's own, so that a constant one has an inverse too.
    """
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    stats = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                                  *[F.covar_samp(features[i], features[j]).alias(f"c{i}_{j}") for i, j in pairs]).collect()
    stats = sorted((row for row in stats if row[label] is not None and row["n"] > len(features) + 1), key=lambda row: row[label])
    total, out = sum(row["n"] for row in stats), []
    for row in stats:
        covariance = np.zeros((len(features), len(features)))
        for i, j in pairs:
            covariance[i, j] = covariance[j, i] = row[f"c{i}_{j}"]
        covariance += np.eye(len(features)) * (np.trace(covariance) / len(features) * 1e-6 + 1e-9)
        out.append(NormalClass(row[label], row["n"] / total, np.array([row[f"m{i}"] for i in range(len(features))]),
                               np.linalg.inv(covariance), float(np.linalg.slogdet(covariance)[1])))
    return out


def without_far_rows(df: DataFrame, label: str, features: Sequence[str], classes: Sequence[NormalClass],
                     far: float = FAR) -> DataFrame:
    """The rows near their own class, so that a second fit is not pulled by mistyped values."""
    near = reduce(lambda a, b: a | b, [(F.col(label) == c.name) & (c.distance(features) <= far) for c in classes], F.lit(False))
    return df.filter(near)


def add_class_probabilities(df: DataFrame, classes: Sequence[NormalClass], names: Sequence[str], features: Sequence[str],
                            usable: Column, predicted: str = "predicted") -> DataFrame:
    """Add `predicted`, the most probable class, and `p_<name>` for each name; NULL where `usable` fails or no class was fitted.

    Likelihoods and their maximum are columns of their own, so that each is computed once a row.
    """
    if not classes:
        return df.withColumns({predicted: F.lit(None).cast("string"), **{f"p_{n}": F.lit(None).cast("double") for n in names}})
    scores = {c.name: f"__score_{i}" for i, c in enumerate(classes)}
    scored = df.withColumns({scores[c.name]: c.log_likelihood(features) for c in classes})
    best = F.array_max(F.array(*[F.struct(F.col(score).alias("score"), F.lit(name).alias("name"))
                                 for name, score in scores.items()]))
    weighed = scored.withColumn("__best", best)
    weighed = weighed.withColumns({score: F.exp(F.col(score) - F.col("__best.score")) for score in scores.values()})
    total = reduce(lambda a, b: a + b, map(F.col, scores.values()))
    return weighed.withColumns({
        predicted: F.when(usable, F.col("__best.name")),
        **{f"p_{n}": F.when(usable, F.col(scores[n]) / total if n in scores else F.lit(0.0)) for n in names},
    }).drop("__best", *scores.values())
