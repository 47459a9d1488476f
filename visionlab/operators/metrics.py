"""Scoring of prediction logs: pair reduction, confusion cells and metrics.

All metrics of a run are computed from its *cells*: the count of each
(label, prediction) pair. One job scores every run at once. The only shuffle
over raw rows is the reduction of repeated (run, sample) predictions; after
that a run holds at most (classes seen)^2 cells, so a run that owns a third of
the log costs no more downstream than a small one, and the cell aggregate is
combined map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RUN = "run_id"


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def score_order(time_col: str = "scored_at"):
    """Orders the scores of one sample: the latest, then the smallest prediction, nulls last."""
    return F.struct(
        (-F.unix_micros(F.col(time_col))).alias("t"),
        F.col("prediction").isNull().alias("missing"),
        F.col("prediction").alias("prediction"),
        F.col("label").alias("label"),
    )


def reduce_predictions(predictions: DataFrame, keys=RUN, sample_col: str = "sample_id",
                       time_col: str = "scored_at") -> DataFrame:
    """One row per (run, sample): the latest score, then the smallest prediction.

    Null predictions sort after every value, so a kept null means the latest
    attempt produced nothing. ``n_input`` counts the raw rows of the group and
    ``prediction`` stays null when the kept row had none.
    """
    ks = _keys(keys)
    return (predictions.groupBy(*ks, sample_col)
            .agg(F.min(score_order(time_col)).alias("kept"), F.count(F.lit(1)).alias("n_input"))
            .select(*ks, sample_col, F.col("kept.label").alias("label"),
                    F.col("kept.prediction").alias("prediction"), "n_input"))


def scored_pairs(predictions: DataFrame, keys=RUN) -> DataFrame:
    """(run, sample, label, prediction) of every scored test sample."""
    return (reduce_predictions(predictions, keys)
            .filter(F.col("prediction").isNotNull())
            .drop("n_input"))


def pair_cells(pairs: DataFrame, keys=RUN) -> DataFrame:
    """Count of every observed (label, prediction) pair per run."""
    ks = _keys(keys)
    return pairs.groupBy(*ks, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def confusion_from_cells(cells: DataFrame, num_classes: int, keys=RUN) -> DataFrame:
    """All K x K cells per run, zeros included; out-of-range pairs ignored.

    The observed cells of a run (at most K^2 after the map-side combine) are
    gathered into one small map, then the full grid is generated per run, so
    no join with a class table and no shuffle of zero cells is needed.
    """
    ks = _keys(keys)
    k = num_classes
    in_range = (F.col("label").between(0, k - 1) & F.col("prediction").between(0, k - 1))
    entry = F.when(in_range, F.struct((F.col("label") * k + F.col("prediction")).alias("cell"),
                                      F.col("n").cast("bigint").alias("n")))
    per_run = cells.groupBy(*ks).agg(F.map_from_entries(F.collect_list(entry)).alias("m"))
    grid = per_run.select(*ks, "m", F.explode(F.sequence(F.lit(0), F.lit(k * k - 1))).alias("cell"))
    return grid.select(
        *ks,
        (F.col("cell") / k).cast("int").alias("label"),
        (F.col("cell") % k).cast("int").alias("prediction"),
        F.coalesce(F.try_element_at(F.col("m"), F.col("cell")), F.lit(0).cast("bigint")).alias("n"),
    )


def accuracy_from_cells(cells: DataFrame, keys=RUN) -> DataFrame:
    """n scored pairs and the share whose prediction equals the label."""
    ks = _keys(keys)
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
    return (cells.groupBy(*ks)
            .agg(F.sum("n").cast("bigint").alias("n"), F.sum(hit).cast("bigint").alias("n_correct"))
            .select(*ks, "n", "n_correct",
                    F.try_divide(F.col("n_correct").cast("double"), F.col("n")).alias("test_accuracy")))


def class_stats(cells: DataFrame, keys=RUN) -> DataFrame:
    """Per run and class seen as label or prediction: support, predicted, tp.

    Every cell contributes its count to the support of its label and to the
    predicted count of its prediction, in one pass over the small cell table.
    """
    ks = _keys(keys)
    n = F.col("n").cast("bigint")
    zero = F.lit(0).cast("bigint")
    tp = F.when(F.col("label") == F.col("prediction"), n).otherwise(zero)
    sides = F.array(
        F.struct(F.col("label").alias("c"), n.alias("support"), zero.alias("predicted"), tp.alias("tp")),
        F.struct(F.col("prediction").alias("c"), zero.alias("support"), n.alias("predicted"),
                 zero.alias("tp")),
    )
    return (cells.select(*ks, F.explode(sides).alias("s"))
            .groupBy(*ks, F.col("s.c").alias("class_label"))
            .agg(F.sum("s.support").alias("support"), F.sum("s.predicted").alias("predicted"),
                 F.sum("s.tp").alias("tp")))


def _ratio(num, den) -> F.Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def per_class_from_cells(cells: DataFrame, keys=RUN) -> DataFrame:
    """Support, predicted, tp, precision, recall and F1 per run and class."""
    ks = _keys(keys)
    s = class_stats(cells, ks)
    tp, sup, pred = F.col("tp"), F.col("support"), F.col("predicted")
    return s.select(*ks, "class_label", "support", "predicted", "tp",
                    _ratio(tp, pred).alias("precision"), _ratio(tp, sup).alias("recall"),
                    _ratio(2 * tp, sup + pred).alias("f1"))


def macro_f1_from_cells(cells: DataFrame, keys=RUN) -> DataFrame:
    """Unweighted mean of per-class F1 over the classes a run's pairs mention.

    A class with no true positive scores 0; classes are not weighted by
    support (a support-weighted F1 is a different, larger number on skewed
    test sets).
    """
    ks = _keys(keys)
    return (per_class_from_cells(cells, ks).groupBy(*ks)
            .agg(F.count(F.lit(1)).cast("int").alias("n_classes"), F.avg("f1").alias("test_macro_f1")))


# ---------------------------------------------------------------- queries


def confusion_matrix(predictions: DataFrame, num_classes: int = 8, keys=RUN) -> DataFrame:
    """run_id, label, prediction, n over all K x K cells of every run."""
    return confusion_from_cells(pair_cells(scored_pairs(predictions, keys), keys), num_classes, keys)


def accuracy(predictions: DataFrame, keys=RUN) -> DataFrame:
    """run_id, n, test_accuracy; out-of-range predictions count as wrong."""
    return accuracy_from_cells(pair_cells(scored_pairs(predictions, keys), keys), keys).drop("n_correct")


def macro_f1(predictions: DataFrame, keys=RUN) -> DataFrame:
    """run_id, n_classes, test_macro_f1."""
    return macro_f1_from_cells(pair_cells(scored_pairs(predictions, keys), keys), keys)


def per_class_report(predictions: DataFrame, keys=RUN) -> DataFrame:
    """run_id, class_label, support, predicted, tp, precision, recall, f1."""
    return per_class_from_cells(pair_cells(scored_pairs(predictions, keys), keys), keys)


def run_scores(cells: DataFrame, keys=RUN, sums: dict[str, str] | None = None) -> DataFrame:
    """Scored count, correct count, accuracy and macro-F1 per run in one pass.

    ``cells`` holds (keys, label, prediction, n) rows, any mix of raw rows with
    ``n = 1`` and pre-counted cells; a null prediction means "not scored" and
    only adds to the ``sums`` columns (name -> SQL type), which are summed per
    run. Every row is split into its label side and its prediction side, then
    aggregated per (run, class) -- combined map-side, at most K + 1 rows per
    run and partition -- and once more per run. No branch is joined back, so
    the input is scanned and shuffled once.
    """
    ks = _keys(keys)
    sums = dict(sums or {})
    n = F.col("n").cast("bigint")
    zero = F.lit(0).cast("bigint")
    scored = F.col("prediction").isNotNull()
    n_scored = F.when(scored, n).otherwise(zero)
    tp = F.when(F.col("label") == F.col("prediction"), n).otherwise(zero)
    label_side = F.struct(F.when(scored, F.col("label")).alias("c"), n_scored.alias("support"),
                          zero.alias("predicted"), tp.alias("tp"),
                          *[F.col(c).cast(t).alias(c) for c, t in sums.items()])
    prediction_side = F.struct(F.col("prediction").alias("c"), zero.alias("support"),
                               n_scored.alias("predicted"), zero.alias("tp"),
                               *[F.lit(None).cast(t).alias(c) for c, t in sums.items()])
    per_class = (cells.select(*ks, F.explode(F.array(label_side, prediction_side)).alias("s"))
                 .groupBy(*ks, F.col("s.c").alias("c"))
                 .agg(F.sum("s.support").alias("support"), F.sum("s.predicted").alias("predicted"),
                      F.sum("s.tp").alias("tp"), *[F.sum(f"s.{c}").alias(c) for c in sums]))
    f1 = F.when(F.col("c").isNotNull(),
                _ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")))
    per_run = per_class.groupBy(*ks).agg(
        F.sum("support").cast("bigint").alias("n_scored"), F.sum("tp").cast("bigint").alias("n_correct"),
        F.count(f1).cast("int").alias("n_classes"), F.avg(f1).alias("test_macro_f1"),
        *[F.sum(c).alias(c) for c in sums])
    return per_run.withColumn(
        "test_accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_scored")))


def score_runs(predictions: DataFrame, keys=RUN) -> DataFrame:
    """Every run of a prediction log scored at once.

    n_scored, n_correct, test_accuracy, test_macro_f1, and n_dropped = input
    rows not used (repeated scores and null predictions). The log is reduced
    once per (run, sample) -- the only shuffle of raw rows, spread over
    samples so a run holding a third of the log is cut into many tasks --
    and the reduced rows are scored in one pass.
    """
    return score_reduced(reduce_predictions(predictions, keys), keys)


def score_reduced(reduced: DataFrame, keys=RUN) -> DataFrame:
    """``score_runs`` from one row per (run, sample) with its label, prediction and ``n_input``."""
    ks = _keys(keys)
    scores = run_scores(reduced.withColumn("n", F.lit(1)), ks, {"n_input": "bigint"})
    return scores.select(*ks, "n_scored", "n_correct", "test_accuracy", "test_macro_f1",
                         (F.col("n_input") - F.col("n_scored")).cast("bigint").alias("n_dropped"))


def top_confusions(predictions: DataFrame, k: int = 3, num_classes: int = 8, keys=RUN) -> DataFrame:
    """The k largest off-diagonal cells of each run (ties: label, prediction).

    The window is partitioned by run and holds at most K^2 cells per run.
    """
    ks = _keys(keys)
    cells = confusion_matrix(predictions, num_classes, ks)
    off = cells.filter((F.col("n") > 0) & (F.col("label") != F.col("prediction")))
    w = Window.partitionBy(*ks).orderBy(F.desc("n"), "label", "prediction")
    return (off.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select(*ks, "rank", "label", "prediction", "n"))


def class_scores_by_scenario(predictions: DataFrame, num_classes: int = 8) -> DataFrame:
    """experiment, class_label, n_runs, support, mean_recall, mean_f1.

    Shows which classes a training scenario serves badly: each run's
    per-class recall and F1 come from its cells, and are averaged over the
    runs of the scenario (read from the run id) whose test rows contain the
    class. Means are rounded to 12 places like every reported mean.
    """
    from ..functions.names import scenario_of_run

    per = per_class_from_cells(pair_cells(scored_pairs(predictions)))
    seen = per.filter((F.col("support") > 0) & F.col("class_label").between(0, num_classes - 1))
    return (seen.withColumn("experiment", scenario_of_run("run_id"))
            .groupBy("experiment", "class_label")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.sum("support").cast("bigint").alias("support"),
                 F.round(F.avg("recall"), 12).alias("mean_recall"),
                 F.round(F.avg("f1"), 12).alias("mean_f1"))
            .orderBy("experiment", "class_label"))


# ------------------------------------------------- DuckDB statements of the same results

# Scored pairs: latest scored_at per (run, sample), then smallest prediction, nulls last.
SCORED_PAIRS_SQL = """
scored AS (
  SELECT run_id, sample_id, label, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, sample_id
        ORDER BY scored_at DESC, prediction ASC NULLS LAST, label) AS rn
    FROM predictions) WHERE rn = 1 AND prediction IS NOT NULL
),
cells AS (SELECT run_id, label, prediction, count(*) AS n FROM scored GROUP BY ALL),
classes AS (
  SELECT run_id, c AS class_label, sum(sup) AS support, sum(pred) AS predicted, sum(tp) AS tp FROM (
    SELECT run_id, label AS c, n AS sup, 0 AS pred, CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM cells
    UNION ALL
    SELECT run_id, prediction AS c, 0, n, 0 FROM cells) GROUP BY ALL
)
"""

ACCURACY_SQL = "WITH " + SCORED_PAIRS_SQL + """
SELECT run_id, sum(n)::BIGINT AS n,
       sum(CASE WHEN label = prediction THEN n ELSE 0 END)::DOUBLE / sum(n) AS test_accuracy
FROM cells GROUP BY run_id
"""

MACRO_F1_SQL = "WITH " + SCORED_PAIRS_SQL + """
SELECT run_id, count(*)::INTEGER AS n_classes,
       avg(CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted) END) AS test_macro_f1
FROM classes GROUP BY run_id
"""

PER_CLASS_REPORT_SQL = "WITH " + SCORED_PAIRS_SQL + """
SELECT run_id, class_label::INTEGER AS class_label, support::BIGINT AS support,
       predicted::BIGINT AS predicted, tp::BIGINT AS tp,
       CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
       CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
       CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted) END AS f1
FROM classes
"""

CONFUSION_MATRIX_SQL = "WITH " + SCORED_PAIRS_SQL + """,
runs AS (SELECT DISTINCT run_id FROM scored),
grid AS (SELECT run_id, l.i::INTEGER AS label, p.i::INTEGER AS prediction
         FROM runs, range(8) l(i), range(8) p(i))
SELECT g.run_id, g.label, g.prediction, coalesce(c.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN cells c USING (run_id, label, prediction)
"""

SCORE_RUNS_SQL = "WITH " + SCORED_PAIRS_SQL + """,
f1 AS (SELECT run_id, avg(CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted) END) AS f
       FROM classes GROUP BY run_id),
s AS (SELECT run_id, count(*) AS n_scored, count(*) FILTER (WHERE label = prediction) AS n_correct
      FROM scored GROUP BY run_id),
raw AS (SELECT run_id, count(*) AS n_input FROM predictions GROUP BY run_id)
SELECT raw.run_id, coalesce(s.n_scored, 0)::BIGINT AS n_scored, coalesce(s.n_correct, 0)::BIGINT AS n_correct,
       s.n_correct::DOUBLE / s.n_scored AS test_accuracy, f1.f AS test_macro_f1,
       (raw.n_input - coalesce(s.n_scored, 0))::BIGINT AS n_dropped
FROM raw LEFT JOIN s USING (run_id) LEFT JOIN f1 USING (run_id)
"""

TOP_CONFUSIONS_SQL = "WITH " + SCORED_PAIRS_SQL + """
SELECT run_id, rank::INTEGER AS rank, label, prediction, n::BIGINT AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, label, prediction) AS rank
  FROM cells WHERE label <> prediction AND label BETWEEN 0 AND 7 AND prediction BETWEEN 0 AND 7)
WHERE rank <= 3
"""

CLASS_SCORES_BY_SCENARIO_SQL = "WITH " + SCORED_PAIRS_SQL + """
SELECT CASE WHEN len(string_split(run_id, '__')) >= 3
            THEN upper(trim(string_split(run_id, '__')[-2])) END AS experiment,
       class_label::INTEGER AS class_label, count(*)::BIGINT AS n_runs, sum(support)::BIGINT AS support,
       round(avg(tp / support), 12) AS mean_recall,
       round(avg(CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted) END), 12) AS mean_f1
FROM classes WHERE support > 0 AND class_label BETWEEN 0 AND 7
GROUP BY ALL
"""
