"""Losses: logit scoring, per-sample cross-entropy and training-loss logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.logits import cross_entropy, predicted_label
from .metrics import run_scores


def _with_logits(test_logits: DataFrame) -> DataFrame:
    return test_logits.filter(F.col("logits").isNotNull())


def predict_labels(test_logits: DataFrame) -> DataFrame:
    """run_id, sample_id, label, prediction (first arg-max) per non-null logit row."""
    return _with_logits(test_logits).select(
        "run_id", "sample_id", "label", predicted_label("logits").alias("prediction"))


def cross_entropy_losses(test_logits: DataFrame) -> DataFrame:
    """run_id, sample_id, loss per non-null logit row."""
    return _with_logits(test_logits).select(
        "run_id", "sample_id", cross_entropy("logits", "label").alias("loss"))


def score_logit_runs(test_logits: DataFrame) -> DataFrame:
    """n, accuracy, macro-F1 and mean loss per run, in one pass.

    Every row with logits is scored; a vector without a maximum (no finite
    entry) predicts -1, which is wrong for every label. The loss sum rides
    along the per-class aggregate, so the logits are read and shuffled once.
    """
    rows = _with_logits(test_logits).select(
        "run_id", "label", F.coalesce(predicted_label("logits"), F.lit(-1)).alias("prediction"),
        F.lit(1).alias("n"), cross_entropy("logits", "label").alias("loss_sum"))
    rows = rows.withColumn("loss_n", F.col("loss_sum").isNotNull().cast("bigint"))
    scores = run_scores(rows, "run_id", {"loss_sum": "double", "loss_n": "bigint"})
    return scores.select("run_id", F.col("n_scored").alias("n"), "test_accuracy", "test_macro_f1",
                         F.try_divide(F.col("loss_sum"), F.col("loss_n")).alias("mean_loss"))


def approx_loss_quantiles(test_logits: DataFrame, probs=(0.25, 0.5, 0.75, 0.95),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate loss quantiles per run from mergeable sketches.

    Null and NaN losses are not counted. Each run keeps a bounded sketch, so a
    run of any size is aggregated map-side without holding its rows.
    """
    losses = cross_entropy_losses(test_logits).filter(
        F.col("loss").isNotNull() & ~F.isnan("loss"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    agg = losses.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("loss", list(probs), accuracy).alias("_q"))
    return agg.select("run_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


LOSS_LOG_KEYS = ("run_id", "epoch", "batch")


def log_order(rest: list[str]):
    """Orders the entries of one batch: the latest, then the smaller loss; carries the other columns along."""
    return F.struct((-F.unix_micros("logged_at")).alias("t"), F.col("loss").alias("l"),
                    F.struct(*[F.col(c) for c in rest]).alias("row"))


def clean_loss_log(batch_losses: DataFrame) -> DataFrame:
    """One row per (run, epoch, batch): the latest logged value, ties by smaller loss.

    Spark orders NaN above every number, so a NaN loss loses a tie.
    Applying the job twice changes nothing.
    """
    cols = batch_losses.columns
    rest = [c for c in cols if c not in LOSS_LOG_KEYS]
    return (batch_losses.groupBy(*LOSS_LOG_KEYS).agg(F.min(log_order(rest)).alias("_m"))
            .select(*[F.col(c) if c in LOSS_LOG_KEYS else F.col(f"_m.row.{c}").alias(c) for c in cols]))


def epoch_loss_from_clean(clean: DataFrame) -> DataFrame:
    """Per (run, epoch): batches, rows, mean of batch losses and per-sample loss."""
    return (clean.groupBy("run_id", "epoch")
            .agg(F.count(F.lit(1)).alias("n_batches"),
                 F.sum("batch_rows").cast("bigint").alias("n_rows"),
                 F.avg("loss").alias("epoch_loss"),
                 F.try_divide(F.sum(F.col("loss") * F.col("batch_rows")),
                              F.sum("batch_rows")).alias("sample_loss")))


def epoch_loss(batch_losses: DataFrame) -> DataFrame:
    """Training loss per run and epoch, a mean of per-batch means.

    A short last batch weighs as much as a full one in ``epoch_loss``;
    ``sample_loss`` weights each batch by its rows. Re-logged batches are
    resolved per (run, epoch, batch), which spreads even one long epoch over
    all tasks; the epochs are then summed from partial sums.
    """
    return epoch_loss_from_clean(clean_loss_log(batch_losses))


def epoch_loss_trend(batch_losses: DataFrame) -> DataFrame:
    """Per run: loss of the first and the last logged epoch and the epoch of the lowest loss.

    Built on ``epoch_loss`` (mean of batch means after resolving re-logged
    batches). ``best_epoch`` ignores NaN epochs and takes the earliest epoch on
    ties; ``improvement`` is first minus last loss, positive when training
    lowered the loss. The per-run aggregate reads one small row per epoch.
    """
    epochs = epoch_loss(batch_losses)
    finite = F.col("epoch_loss").isNotNull() & ~F.isnan("epoch_loss")
    best_key = F.when(finite, F.struct("epoch_loss", "epoch"))
    return (epochs.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_epochs"),
                 F.min("epoch").alias("first_epoch"), F.min_by("epoch_loss", "epoch").alias("first_loss"),
                 F.max("epoch").alias("last_epoch"), F.max_by("epoch_loss", "epoch").alias("last_loss"),
                 F.min_by("epoch", best_key).alias("best_epoch"),
                 F.min(F.when(finite, F.col("epoch_loss"))).alias("best_loss"))
            .withColumn("improvement", F.col("first_loss") - F.col("last_loss")))


# ------------------------------------------------- DuckDB statements of the same results

PREDICT_LABELS_SQL = """
SELECT run_id, sample_id, label,
       (list_position(logits, list_max(logits)) - 1)::INTEGER AS prediction
FROM test_logits WHERE logits IS NOT NULL
"""

CROSS_ENTROPY_SQL = """
SELECT run_id, sample_id,
       list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) - z[label + 1] AS loss
FROM (SELECT run_id, sample_id, label, logits::DOUBLE[] AS z FROM test_logits WHERE logits IS NOT NULL)
"""

SCORE_LOGIT_RUNS_SQL = """
WITH rows AS (
  SELECT run_id, label, coalesce((list_position(logits, list_max(logits)) - 1)::INTEGER, -1) AS prediction,
         list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) - z[label + 1] AS loss
  FROM (SELECT *, logits::DOUBLE[] AS z FROM test_logits WHERE logits IS NOT NULL)
),
cells AS (SELECT run_id, label, prediction, count(*) AS n FROM rows GROUP BY ALL),
classes AS (
  SELECT run_id, c, sum(sup) AS support, sum(pred) AS predicted, sum(tp) AS tp FROM (
    SELECT run_id, label AS c, n AS sup, 0 AS pred, CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM cells
    UNION ALL SELECT run_id, prediction, 0, n, 0 FROM cells) GROUP BY ALL
),
f1 AS (SELECT run_id, avg(CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted) END) AS f
       FROM classes GROUP BY run_id)
SELECT r.run_id, count(*)::BIGINT AS n,
       (count(*) FILTER (WHERE label = prediction))::DOUBLE / count(*) AS test_accuracy,
       any_value(f1.f) AS test_macro_f1, avg(loss) AS mean_loss
FROM rows r JOIN f1 USING (run_id) GROUP BY r.run_id
"""

CLEAN_LOSS_LOG_SQL = """
SELECT run_id, epoch, batch, batch_rows, loss, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch, batch
      ORDER BY logged_at DESC, CASE WHEN isfinite(loss) OR isinf(loss) THEN 0 ELSE 1 END, loss,
               batch_rows) AS rn
  FROM batch_losses) WHERE rn = 1
"""

EPOCH_LOSS_SQL = "WITH clean AS (" + CLEAN_LOSS_LOG_SQL + """)
SELECT run_id, epoch, count(*)::BIGINT AS n_batches, sum(batch_rows)::BIGINT AS n_rows,
       avg(loss) AS epoch_loss, sum(loss * batch_rows) / sum(batch_rows) AS sample_loss
FROM clean GROUP BY run_id, epoch
"""

EPOCH_LOSS_TREND_SQL = "WITH epochs AS (" + EPOCH_LOSS_SQL + """)
SELECT run_id, count(*)::BIGINT AS n_epochs,
       min(epoch) AS first_epoch, arg_min(epoch_loss, epoch) AS first_loss,
       max(epoch) AS last_epoch, arg_max(epoch_loss, epoch) AS last_loss,
       arg_min(epoch, (epoch_loss, epoch)) FILTER (WHERE NOT isnan(epoch_loss)) AS best_epoch,
       min(epoch_loss) FILTER (WHERE NOT isnan(epoch_loss)) AS best_loss,
       arg_min(epoch_loss, epoch) - arg_max(epoch_loss, epoch) AS improvement
FROM epochs GROUP BY run_id
"""
