"""Comparisons between training scenarios: by shared test images, by image, and by feature space."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.names import SCENARIOS
from .datasets import REAL, SYNTHETIC, TEST
from .metrics import SCORED_PAIRS_SQL, scored_pairs

_RUN = r"(?s)^(.*)__(.*)__(.*)$"


def _run_part(i: int) -> Column:
    """Model (1), scenario (2) or preset (3) of a run id, cut at its last two ``__``; empty for other ids."""
    return F.regexp_extract("run_id", _RUN, i)


def sign_test(only_a: int, only_b: int) -> float:
    """Two-sided chance of so uneven a split by tossing a fair coin; below 1e-12 it is 0.

    The terms of the sum shrink away from the smaller count, so the sum stops
    where they no longer matter.
    """
    n, k = only_a + only_b, min(only_a, only_b)
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2))
    total = 0.0
    while term > total * 1e-17:
        total += term
        term *= k / (n - k + 1)
        k -= 1
    p = min(1.0, 2 * total)
    return p if p >= 1e-12 else 0.0


@F.pandas_udf(DoubleType())
def _sign_tests(only_a: pd.Series, only_b: pd.Series) -> pd.Series:
    return pd.Series([sign_test(int(a), int(b)) for a, b in zip(only_a, only_b)], dtype="float64")


def compare_scenarios(predictions: DataFrame) -> DataFrame:
    """Whether two scenarios of a model and preset differ on the images that both scored.

    Each image gives one verdict per scenario; only images where exactly one
    of two scenarios is right say anything about the difference.
    """
    right = (F.col("prediction") == F.col("label")).cast("int")
    verdicts = (scored_pairs(predictions)
                .select(_run_part(1).alias("model"), _run_part(3).alias("augmentation"), "sample_id",
                        _run_part(2).alias("experiment"), right.alias("right"))
                .where(F.col("experiment").isin(*SCENARIOS))
                .groupBy("model", "augmentation", "sample_id")
                .agg(*[F.max(F.when(F.col("experiment") == e, F.col("right"))).alias(e) for e in SCENARIOS]))
    pairs = F.array(*[F.struct(F.lit(a).alias("experiment_a"), F.lit(b).alias("experiment_b"), F.col(a).alias("a"), F.col(b).alias("b"))
                      for a, b in combinations(SCENARIOS, 2)])
    counted = (verdicts.select("model", "augmentation", F.explode(pairs).alias("p")).select("model", "augmentation", "p.*")
               .where("a IS NOT NULL AND b IS NOT NULL")
               .groupBy("model", "augmentation", "experiment_a", "experiment_b")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("a") > F.col("b")).alias("only_a"),
                    F.count_if(F.col("a") < F.col("b")).alias("only_b")))
    return (counted.withColumn("gap", (F.col("only_a") - F.col("only_b")) / F.col("n"))
            .withColumn("p_value", _sign_tests("only_a", "only_b")))


def image_difficulty(predictions: DataFrame) -> DataFrame:
    """How many runs get each image wrong, by scenario, and what they mostly take it for."""
    wrong = (F.col("prediction") != F.col("label")).cast("int")
    scenario = _run_part(2)
    per_guess = (scored_pairs(predictions).withColumn("wrong", wrong).withColumn("scenario", scenario)
                 .groupBy("sample_id", "label", "prediction", "wrong")
                 .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("scenario") == e).alias(e) for e in SCENARIOS]))
    mistake = F.min(F.when(F.col("wrong") == 1, F.struct((-F.col("n")).alias("n"), "prediction")))
    return (per_guess.groupBy("sample_id", "label")
            .agg(F.sum("n").alias("n_runs"), F.sum(F.col("n") * F.col("wrong")).alias("n_wrong"), mistake.alias("m"),
                 *[F.try_divide(F.sum(F.col(e) * F.col("wrong")), F.sum(e)).alias(e) for e in SCENARIOS])
            .select("sample_id", "label", "n_runs", "n_wrong", (F.col("n_wrong") / F.col("n_runs")).alias("error_rate"),
                    *SCENARIOS, F.col("m.prediction").alias("mistaken_for")))


# ---------------------------------------------------------------- feature space

_MOMENTS = "class_name string, split string, n bigint, mean array<double>, spread array<double>"


def _merge(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, mean and summed squared deviations of groups taken together."""
    n, mean, spread = parts[0]
    for m, other, more in parts[1:]:
        gap = other - mean
        spread = spread + more + np.outer(gap, gap) * (n * m / (n + m))
        mean = mean + gap * (m / (n + m))
        n += m
    return n, mean, spread


def _partial_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict[tuple, tuple] = {}
    for batch in batches:
        for key, rows in batch.groupby(["class_name", "split"]):
            x = np.stack(rows["embedding"]).astype(np.float64)
            part = len(x), x.mean(axis=0), (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
            found[key] = _merge([found[key], part]) if key in found else part
    yield pd.DataFrame([(*key, n, mean, spread.ravel()) for key, (n, mean, spread) in found.items()],
                       columns=["class_name", "split", "n", "mean", "spread"])


def frechet_distance(a: tuple, b: tuple) -> tuple[float, float | None]:
    """Distance of the means, and the Frechet distance of normal distributions with these moments."""
    (n, mean_a, spread_a), (m, mean_b, spread_b) = a, b
    gap = float(np.linalg.norm(mean_a - mean_b))
    if n < 2 or m < 2:
        return gap, None
    cov_a, cov_b = spread_a / (n - 1), spread_b / (m - 1)
    values, axes = np.linalg.eigh(cov_a)
    root = axes * np.sqrt(np.maximum(values, 0)) @ axes.T
    shared = np.sqrt(np.maximum(np.linalg.eigvalsh(root @ cov_b @ root), 0)).sum()
    return gap, float(gap ** 2 + np.trace(cov_a) + np.trace(cov_b) - 2 * shared)


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    sides = {}
    for split, parts in rows.groupby("split"):
        sides[split] = _merge([(r.n, r.mean_, r.spread.reshape(len(r.mean_), -1)) for r in parts.rename(columns={"mean": "mean_"}).itertuples()])
    name = rows["name"].iloc[0]
    found = [(name, a, b, sides[a][0], sides[b][0], *frechet_distance(sides[a], sides[b]))
             for a, b in ((REAL, SYNTHETIC), (REAL, TEST), (SYNTHETIC, TEST)) if a in sides and b in sides]
    return pd.DataFrame(found, columns=["class_name", "split_a", "split_b", "n_a", "n_b", "mean_distance", "frechet"])


def real_synthetic_distance(features: DataFrame) -> DataFrame:
    """Distances between real, synthetic and test images in feature space, overall (null class) and per class.

    Tasks reduce their rows to counts, means and covariances per class and
    split; only these are shuffled and merged.
    """
    rows = features.where(F.col("embedding").isNotNull() & F.col("split").isin(REAL, SYNTHETIC, TEST))
    moments = rows.select("class_name", "split", "embedding").mapInPandas(_partial_moments, _MOMENTS)
    both = F.explode(F.array(F.col("class_name"), F.lit(None).cast("string")))
    named = moments.select(both.alias("name"), "split", "n", "mean", "spread")
    return named.groupBy("name").applyInPandas(
        _distances, "class_name string, split_a string, split_b string, n_a bigint, n_b bigint, mean_distance double, frechet double")


# ------------------------------------------------- DuckDB statements of the same results

COMPARE_SCENARIOS_SQL = "WITH " + SCORED_PAIRS_SQL.strip().split("cells AS")[0] + r"""
named AS (
  SELECT regexp_extract(run_id, '(?s)^(.*)__(.*)__(.*)$', 1) AS model, regexp_extract(run_id, '(?s)^(.*)__(.*)__(.*)$', 2) AS e,
         regexp_extract(run_id, '(?s)^(.*)__(.*)__(.*)$', 3) AS augmentation, sample_id, prediction = label AS ok FROM scored
),
c AS (
  SELECT a.model, a.augmentation, a.e AS experiment_a, b.e AS experiment_b, count(*) AS n,
         count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a, count(*) FILTER (WHERE b.ok AND NOT a.ok) AS only_b
  FROM named a JOIN named b ON a.model = b.model AND a.augmentation = b.augmentation AND a.sample_id = b.sample_id AND a.e < b.e
  WHERE a.e IN ('E1', 'E2', 'E3', 'E4') AND b.e IN ('E1', 'E2', 'E3', 'E4') GROUP BY ALL
),
p AS (
  SELECT *, least(1, 2 * list_sum(list_transform(range(least(only_a, only_b) + 1), lambda i:
      exp(lgamma(only_a + only_b + 1) - lgamma(i + 1) - lgamma(only_a + only_b - i + 1) - (only_a + only_b) * ln(2))))) AS p FROM c
)
SELECT model, augmentation, experiment_a, experiment_b, n, only_a, only_b, (only_a - only_b) / n AS gap,
       CASE WHEN p < 1e-12 THEN 0 ELSE p END AS p_value FROM p
"""

IMAGE_DIFFICULTY_SQL = "WITH " + SCORED_PAIRS_SQL.strip().split("cells AS")[0] + r"""
s AS (SELECT *, regexp_extract(run_id, '(?s)^(.*)__(.*)__(.*)$', 2) AS e, (prediction <> label)::INT AS wrong FROM scored),
m AS (
  SELECT sample_id, label, prediction, row_number() OVER (PARTITION BY sample_id, label ORDER BY count(*) DESC, prediction) AS rn
  FROM s WHERE wrong = 1 GROUP BY sample_id, label, prediction
)
SELECT s.sample_id, s.label, count(*) AS n_runs, sum(wrong)::BIGINT AS n_wrong, avg(wrong) AS error_rate,
       avg(wrong) FILTER (WHERE e = 'E1') AS E1, avg(wrong) FILTER (WHERE e = 'E2') AS E2,
       avg(wrong) FILTER (WHERE e = 'E3') AS E3, avg(wrong) FILTER (WHERE e = 'E4') AS E4, any_value(m.prediction) AS mistaken_for
FROM s LEFT JOIN m ON m.sample_id = s.sample_id AND m.label = s.label AND m.rn = 1 GROUP BY s.sample_id, s.label
"""
