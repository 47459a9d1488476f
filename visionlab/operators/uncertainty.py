"""How far scores can be trusted: resampled intervals, calibrated probabilities and the weight of each factor."""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.logits import cross_entropy, predicted_label
from ..session import compute_once, cut_lineage
from .analysis import FACTORS, METRICS, prepare_runs
from .metrics import pair_cells, run_scores, scored_pairs

# ---------------------------------------------------------------- intervals

RESAMPLES = 4000
BOUNDS = ("accuracy_low", "accuracy_high", "macro_f1_low", "macro_f1_high")


def resampled_bounds(label: np.ndarray, prediction: np.ndarray, n: np.ndarray, seed: int, resamples: int = RESAMPLES) -> list[float]:
    """``BOUNDS`` of a run with ``n`` pairs of each label and prediction.

    Drawing as many pairs as there are, with replacement, gives multinomial
    counts, so no single row is needed.
    """
    drawn = np.random.default_rng(seed).multinomial(n.sum(), n / n.sum(), size=resamples).astype(float)
    classes = np.unique(np.concatenate((label, prediction)))
    true, said = (side[:, None] == classes for side in (label, prediction))
    mentioned, right = drawn @ true + drawn @ said, drawn @ (true & said)
    f1 = np.divide(2 * right, mentioned, out=np.zeros_like(right), where=mentioned > 0)
    scores = right.sum(axis=1) / n.sum(), f1.sum(axis=1) / (mentioned > 0).sum(axis=1)
    return [float(q) for s in scores for q in np.quantile(s, (0.025, 0.975))]


def score_intervals(predictions: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Accuracy and macro-F1 of each run with the bounds of their 95 % intervals.

    The bounds are quantiles over seeded resamples of the run's scored pairs. A
    run comes to a task as its counts of pairs, at most classes squared.
    """
    cells = compute_once(pair_cells(scored_pairs(predictions)))

    @F.arrow_udf("struct<" + ",".join(f"{b}:double" for b in BOUNDS) + ">")
    def bounds(runs: pa.Array, pairs: pa.Array) -> pa.Array:
        found = []
        for run, own in zip(runs.to_pylist(), pairs):
            columns = [own.values.field(i).to_numpy() for i in range(3)]
            found.append(dict(zip(BOUNDS, resampled_bounds(*columns, crc32(run.encode()), resamples))))
        return pa.array(found, pa.struct([(b, pa.float64()) for b in BOUNDS]))

    pairs = cells.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("label", "prediction", "n"))).alias("pairs"))
    own = pairs.select("run_id", bounds.asNondeterministic()("run_id", "pairs").alias("b"))
    return run_scores(cells).join(own, "run_id").select(
        "run_id", F.col("n_scored").alias("n"), "test_accuracy", "b.accuracy_low", "b.accuracy_high", "test_macro_f1", "b.macro_f1_low", "b.macro_f1_high")


# ---------------------------------------------------------------- calibration

MOST_SCALE = 100.0
#: Parts that a pass divides the range of each run's scale into, and the passes.
PARTS, PASSES = 32, 7


def _slopes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over rows of the slope of the loss at the inner points of the run's range."""
    for pdf in batches:
        if not len(pdf):
            continue
        z = np.stack(pdf["logits"]).astype(float)
        z -= z.max(axis=1, keepdims=True)
        low, high = pdf["low"].to_numpy(), pdf["high"].to_numpy()
        scale = low[:, None] + (high - low)[:, None] * np.arange(1, PARTS) / PARTS
        weight = np.exp(scale[:, :, None] * z[:, None, :])
        slope = (weight * z[:, None, :]).sum(axis=2) / weight.sum(axis=2) - z[np.arange(len(z)), pdf["label"]][:, None]
        runs, place = np.unique(pdf["run_id"].to_numpy(dtype=str), return_inverse=True)
        sums = np.zeros((len(runs), PARTS - 1))
        np.add.at(sums, place, slope)
        yield pd.DataFrame({"run_id": runs, "slopes": list(sums)})


def fit_scales(rows: DataFrame) -> DataFrame:
    """``run_id, scale``: the factor on ``logits`` that gives each run the smallest mean cross-entropy.

    The loss is convex in the scale, so its slope changes sign once. Each pass
    over the rows adds up the slopes at some points and keeps the part where
    the sign changes, for all runs at once.
    """
    ranges = rows.select("run_id").distinct().select("run_id", F.lit(0.0).alias("low"), F.lit(MOST_SCALE).alias("high"))
    for _ in range(PASSES):
        sums = rows.join(ranges, "run_id").select("run_id", "label", "logits", "low", "high").mapInPandas(_slopes, "run_id string, slopes array<double>")
        falling = sum((F.sum(F.col("slopes")[i]) < 0).cast("int") for i in range(PARTS - 1))
        step = (F.col("high") - F.col("low")) / PARTS
        ranges = cut_lineage(ranges.join(sums.groupBy("run_id").agg(falling.alias("part")), "run_id").select(
            "run_id", (F.col("low") + F.col("part") * step).alias("low"), (F.col("low") + (F.col("part") + 1) * step).alias("high")))
    return ranges.select("run_id", ((F.col("low") + F.col("high")) / 2).alias("scale"))


def _confidence(logits: Column) -> Column:
    """The highest probability of a vector of logits."""
    top = F.array_max(logits)
    return 1 / F.aggregate(logits, F.lit(0.0), lambda total, x: total + F.exp(x - top))


def calibrate_runs(test_logits: DataFrame, levels: int = 10) -> tuple[DataFrame, DataFrame]:
    """Each run's confidence and loss before and after the best scale, and the reliability table behind them.

    The table has, per run, ``calibrated`` or not and ``level`` of confidence,
    the number of rows, their mean confidence and their accuracy. Rows without
    logits are left out.
    """
    rows = compute_once(test_logits.where(F.col("logits").isNotNull()).select("run_id", "label", F.col("logits").cast("array<double>").alias("logits")))
    scaled = rows.join(fit_scales(rows), "run_id").withColumn("after", F.transform("logits", lambda x: x * F.col("scale")))
    judged = compute_once(scaled.select(
        "run_id", "scale", (predicted_label("logits") == F.col("label")).cast("double").alias("right"),
        *[c for name, column in (("", "logits"), ("calibrated_", "after"))
          for c in (_confidence(F.col(column)).alias(f"{name}confidence"), cross_entropy(column, "label").alias(f"{name}loss"))]))
    runs = judged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("right").alias("test_accuracy"), F.avg("confidence").alias("confidence"), F.avg("loss").alias("loss"),
        F.first("scale").alias("scale"), F.avg("calibrated_confidence").alias("calibrated_confidence"), F.avg("calibrated_loss").alias("calibrated_loss"))
    both = F.array(*[F.struct(F.lit(done).alias("calibrated"), F.col(c).alias("confidence")) for done, c in ((False, "confidence"), (True, "calibrated_confidence"))])
    level = F.least(F.floor(F.col("confidence") * levels), F.lit(levels - 1)).cast("int")
    table = (judged.select("run_id", "right", F.inline(both)).groupBy("run_id", "calibrated", level.alias("level"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"), F.avg("right").alias("accuracy")))
    return runs, table


# ---------------------------------------------------------------- factors

_SMALL = 1e-12


def beta_share(x: float, a: float, b: float) -> float:
    """Share of the beta distribution with parameters ``a`` and ``b`` below ``x``, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_share(1 - x, b, a)
    value, above, below = 1.0, 1.0, 0.0
    for i in range(400):
        m = i // 2
        if i == 0:
            term = 1.0
        elif i % 2 == 0:
            term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        below = 1 / (1 + term * below or 1e-300)
        above = 1 + term / above or 1e-300
        value *= above * below
        if i and abs(1 - above * below) < 1e-15:
            break
    return exp(lgamma(a + b) - lgamma(a) - lgamma(b) + a * log(x) + b * log(1 - x)) / a * (value - 1)


def _fit(cells: pd.DataFrame, factors: list[str]) -> tuple[float, int]:
    """Residual sum of squares of the cells' means, and independent effects, with a constant and these factors."""
    x = np.column_stack([np.ones(len(cells)), *(pd.get_dummies(cells[f]).to_numpy(float) for f in factors)])
    weight = np.sqrt(cells["n"].to_numpy(float))
    y = cells["mean"].to_numpy() - np.average(cells["mean"], weights=cells["n"])
    effects, _, rank, _ = np.linalg.lstsq(x * weight[:, None], y * weight, rcond=None)
    return float(((y - x @ effects) ** 2 * weight**2).sum()), int(rank)


def _explained(counts: np.ndarray, sums: np.ndarray) -> tuple[float, int]:
    """Sum of squares that effects with these normal equations explain, and how many of them are independent."""
    if not len(sums):
        return 0.0, 0
    size, direction = np.linalg.eigh(counts)
    kept = size > _SMALL * max(1.0, size[-1])
    return float(((sums @ direction[:, kept]) ** 2 / size[kept]).sum()), int(kept.sum())


def _within(scores: DataFrame, wide: str, narrow: list[str]) -> tuple[dict, dict, dict]:
    """What is left to explain for each metric once every level of ``wide`` has its own mean.

    Returns, by metric, the sum of squares about these means with the number of
    levels, and the normal equations of the levels of the ``narrow`` factors:
    sums by level, and counts by two levels. Only these go to the driver.
    """
    group = Window.partitionBy("metric", wide)
    about = compute_once(scores.groupBy("metric", wide, *narrow).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"), F.var_pop("score").alias("spread"))
        .withColumn("size", F.sum("n").over(group))
        .withColumn("away", F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(group) / F.col("size")))
    left = {r["metric"]: (r["left"], r["levels"]) for r in about.groupBy("metric").agg(
        F.sum(F.col("n") * (F.col("spread") + F.col("away") ** 2)).alias("left"), F.countDistinct(wide).alias("levels")).collect()}
    levels = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in narrow])
    own = about.withColumn("a", F.explode(levels)).groupBy("metric", wide, "size", "a").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("away")).alias("sum"))
    sums = {(r["metric"], *r["a"]): r["sum"] for r in own.groupBy("metric", "a").agg(F.sum("sum").alias("sum")).collect()}
    other = own.select("metric", wide, F.col("a").alias("b"), F.col("n").alias("m"))
    shared = own.join(other, ["metric", wide]).select("metric", "a", "b", (-F.col("n") * F.col("m") / F.col("size")).alias("n"))
    met = about.select("metric", "n", F.explode(levels).alias("a"), levels.alias("bs")).select("metric", "a", F.explode("bs").alias("b"), F.col("n").cast("double"))
    counts = {(r["metric"], *r["a"], *r["b"]): r["n"] for r in met.unionByName(shared).groupBy("metric", "a", "b").agg(F.sum("n").alias("n")).collect()}
    return left, sums, counts


def factor_importance(runs: DataFrame) -> DataFrame:
    """How much each factor explains of each metric beyond the other two, with an F test.

    The factor with the most levels, as a rule the model, may have any number of
    them: Spark takes its effects out by centring its levels. The least squares
    that remain, over the few levels of the other two, are solved locally.
    """
    prepared = prepare_runs(runs, (*FACTORS, *METRICS)).dropna(subset=list(FACTORS))
    scores = compute_once(prepared.unpivot(list(FACTORS), list(METRICS), "metric", "score").where(F.col("score").isNotNull()))
    numbers = scores.agg(*[F.countDistinct(f).alias(f) for f in FACTORS]).first()
    wide = max(FACTORS, key=lambda f: numbers[f])
    narrow, found = [f for f in FACTORS if f != wide], []
    left, sums, counts = _within(scores, wide, narrow)
    totals = {r["metric"]: r for r in scores.groupBy("metric").agg(F.count(F.lit(1)).alias("n"), F.var_pop("score").alias("spread")).collect()}
    without_wide = scores.groupBy("metric", *narrow).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"), F.var_pop("score").alias("spread")).orderBy("metric", *narrow).toPandas()

    for metric in (m for m in METRICS if m in totals):
        n, total = totals[metric]["n"], totals[metric]["n"] * totals[metric]["spread"]

        def fit(factors: list[str]) -> tuple[float, int]:
            """Residual sum of squares of all runs, and independent effects."""
            if wide not in factors:
                cells = without_wide[without_wide["metric"] == metric]
                rest, effects = _fit(cells, factors)
                return float((cells["n"] * cells["spread"]).sum()) + rest, effects
            rest, effects = left[metric]
            used = sorted(k[1:] for k in sums if k[0] == metric and k[1] in factors)
            gain, more = _explained(np.array([[counts.get((metric, *a, *b), 0.0) for b in used] for a in used]), np.array([sums[metric, *a] for a in used]))
            return max(rest - gain, 0.0), effects + more

        rest, effects = fit(list(FACTORS))
        for factor in FACTORS:
            without, fewer = fit([f for f in FACTORS if f != factor])
            df, gain = effects - fewer, max(without - rest, 0.0)
            noise = rest / (n - effects) if n > effects else 0.0
            f_value = gain / df / noise if df and noise >= _SMALL else None
            p_value = None if f_value is None else beta_share((n - effects) / (n - effects + df * f_value), (n - effects) / 2, df / 2)
            found.append((metric, factor, n, df, gain / total if total >= _SMALL else None, f_value,
                          p_value if p_value is None or p_value >= _SMALL else 0.0))
    return runs.sparkSession.createDataFrame(found, "metric string, factor string, n_runs bigint, df bigint, explained double, f_value double, p_value double")
