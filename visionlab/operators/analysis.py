"""Comparison of runs: rankings, grouped means, pivots, extremes, findings.

Input is a run table (one row per finished training run). ``prepare_runs``
first resolves re-runs and dirty names; every report reads its output. The
reports aggregate one row per run, so each is a single partial aggregation
over the run table followed by work on a handful of rows per factor level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.names import PRESETS, SCENARIOS, clean_level, clean_model
from ..sources.matrices import READ_CONFUSION_MATRICES_SQL
from .ranking import global_positions

FACTORS = ("model", "experiment", "augmentation")
METRICS = ("test_accuracy", "test_macro_f1")
RUN_COLUMNS = ("run_id", "model", "experiment", "augmentation", "epochs", "lr", "batch_size",
               "train_time_sec", "test_accuracy", "test_macro_f1", "confusion_matrix_csv",
               "finished_at", "notes")


def _valid(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def latest_per_run(runs: DataFrame, key: str = "run_id") -> DataFrame:
    """Keep one row per run id: latest finished_at, then larger accuracy, then macro-F1.

    NaN and null metrics rank lowest. The remaining columns close the order,
    so the choice is deterministic even between rows equal on those keys.
    """
    cols = runs.columns
    order = F.struct(
        F.col("finished_at").alias("t"),
        _valid("test_accuracy").alias("acc_ok"),
        F.when(_valid("test_accuracy"), F.col("test_accuracy")).alias("acc"),
        _valid("test_macro_f1").alias("f1_ok"),
        F.when(_valid("test_macro_f1"), F.col("test_macro_f1")).alias("f1"),
        F.struct(*[F.col(c) for c in cols]).alias("row"),
    )
    return runs.groupBy(key).agg(F.max(order).alias("_m")).select(
        *[F.col(f"_m.row.{c}").alias(c) for c in cols])


RESOLVE_COLUMNS = ("run_id", "finished_at") + METRICS


def prepare_runs(runs: DataFrame, keep=None) -> DataFrame:
    """Latest row per run, names cleaned, NaN metrics turned into null.

    ``keep`` names the columns a report reads; the scan is then pruned to
    them plus the columns that choose the latest row. Re-runs that also share
    time and metrics are told apart by the kept columns only.
    """
    if keep is not None:
        wanted = set(keep) | set(RESOLVE_COLUMNS)
        runs = runs.select(*[c for c in runs.columns if c in wanted])
    out = latest_per_run(runs)
    for c in ("experiment", "augmentation"):
        if c in out.columns:
            out = out.withColumn(c, clean_level(c))
    if "model" in out.columns:
        out = out.withColumn("model", clean_model("model"))
    for m in METRICS + ("train_time_sec",):
        if m in out.columns:
            out = out.withColumn(m, F.nanvl(F.col(m), F.lit(None).cast("double")))
    return out


def stable_mean(col: str):
    """Mean rounded to 12 places.

    A double sum depends on the order partial sums are combined in, which
    changes with partitioning; rounding far below the metrics' own precision
    makes the reported mean identical on any cluster size.
    """
    return F.round(F.avg(col), 12)


def factor_levels(prepared: DataFrame, factors=FACTORS) -> DataFrame:
    """One row per (factor, non-null level): n_runs and mean metrics."""
    long = prepared.unpivot(ids=list(METRICS), values=list(factors),
                            variableColumnName="factor", valueColumnName="level")
    return (long.filter(F.col("level").isNotNull())
            .groupBy("factor", "level")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 stable_mean("test_accuracy").alias("test_accuracy"),
                 stable_mean("test_macro_f1").alias("test_macro_f1")))


def factor_summary(runs: DataFrame) -> DataFrame:
    """Mean accuracy and macro-F1 by model, by scenario and by preset.

    ``rank`` orders levels within a factor by mean accuracy (rounded to 12
    places so float summation order cannot split ties), then by level. The
    window is partitioned by factor and sees one row per level.
    """
    levels = factor_levels(prepare_runs(runs, FACTORS))
    w = Window.partitionBy("factor").orderBy(
        F.desc_nulls_last(F.round("test_accuracy", 12)), F.asc("level"))
    return levels.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "factor", "level", "n_runs", "test_accuracy", "test_macro_f1", "rank")


def grouped_means(runs: DataFrame, group_cols=("model", "experiment"),
                  metric: str = "test_accuracy") -> DataFrame:
    """Mean of ``metric`` per key combination, null keys kept and labelled 'nan'."""
    g = list(group_cols)
    prepared = prepare_runs(runs, [*g, metric])
    label = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("nan")) for c in g])
    return (prepared.groupBy(*g)
            .agg(F.count(F.lit(1)).alias("n_runs"), stable_mean(metric).alias("mean"))
            .select(*g, label.alias("label"), "n_runs", "mean")
            .orderBy(F.desc_nulls_last("mean")))


def pivot_means(runs: DataFrame, presets=PRESETS) -> DataFrame:
    """Scenario x preset table of mean accuracy and mean macro-F1.

    The pivot values are given, so Spark does not run a job to discover them.
    """
    prepared = (prepare_runs(runs, ("experiment", "augmentation"))
                .filter(F.col("experiment").isNotNull() & F.col("augmentation").isNotNull()))
    long = prepared.unpivot(ids=["experiment", "augmentation"], values=list(METRICS),
                            variableColumnName="metric", valueColumnName="value")
    wide = long.groupBy("metric", "experiment").pivot("augmentation", list(presets)).agg(stable_mean("value"))
    filled = F.greatest(*[F.col(p).isNotNull() for p in presets])
    return wide.filter(filled).select("metric", "experiment", *presets)


def scenario_gaps(runs: DataFrame) -> DataFrame:
    """Mean accuracy of each scenario per (model, preset), and the gaps to real-only training.

    ``synthetic_gap`` is E2 - E3 (synthetic only against real only),
    ``matched_gap`` is E4 - E3 (as many synthetic images as real ones) and
    ``combined_gain`` is E1 - E3 (adding synthetic to real). A gap is null
    when either scenario has no scored run. The pivot values are given, so no
    job runs to discover them; the output has one row per (model, preset).
    """
    prepared = (prepare_runs(runs, FACTORS)
                .filter(F.col("model").isNotNull() & F.col("augmentation").isNotNull()
                        & F.col("experiment").isin(*SCENARIOS) & F.col("test_accuracy").isNotNull()))
    wide = (prepared.groupBy("model", "augmentation")
            .pivot("experiment", list(SCENARIOS)).agg(stable_mean("test_accuracy")))
    def gap(a: str, b: str) -> F.Column:
        return F.round(F.col(a) - F.col(b), 12)

    return wide.select("model", "augmentation", *SCENARIOS,
                       gap("E2", "E3").alias("synthetic_gap"), gap("E4", "E3").alias("matched_gap"),
                       gap("E1", "E3").alias("combined_gain"))


def rank_runs(runs: DataFrame, metric: str = "test_accuracy") -> DataFrame:
    """Runs ordered by ``metric`` ascending, nulls last, ties by run id."""
    prepared = prepare_runs(runs, [metric]).select("run_id", F.col(metric).alias("value"))
    return global_positions(prepared, [F.asc_nulls_last("value"), F.asc("run_id")]).select(
        "run_id", "value", "position")


BEST_WORST_COLUMNS = ("run_id", "model", "experiment", "augmentation",
                      "test_accuracy", "test_macro_f1", "train_time_sec")


def best_worst_run(runs: DataFrame, metric: str = "test_accuracy") -> DataFrame:
    """Whole rows of the best and worst run by ``metric``; ties go to the smallest run id."""
    return _best_worst_rows(prepare_runs(runs, BEST_WORST_COLUMNS), metric)


def _best_worst_rows(prepared: DataFrame, metric: str = "test_accuracy") -> DataFrame:
    prepared = prepared.filter(F.col(metric).isNotNull())
    row = F.struct(*[F.col(c) for c in BEST_WORST_COLUMNS])
    ext = prepared.agg(
        F.min_by(row, F.struct((-F.col(metric)).alias("k"), F.col("run_id"))).alias("best"),
        F.min_by(row, F.struct(F.col(metric).alias("k"), F.col("run_id"))).alias("worst"))
    pairs = ext.select(F.explode(F.array(
        F.struct(F.lit("best").alias("kind"), F.col("best").alias("r")),
        F.struct(F.lit("worst").alias("kind"), F.col("worst").alias("r")))).alias("x"))
    return (pairs.filter(F.col("x.r").isNotNull())
            .select(F.col("x.kind").alias("kind"), *[F.col(f"x.r.{c}").alias(c) for c in BEST_WORST_COLUMNS]))


def best_worst_levels(runs: DataFrame) -> DataFrame:
    """Best model, best and worst scenario and preset by mean accuracy."""
    levels = factor_levels(prepare_runs(runs, FACTORS)).filter(F.col("test_accuracy").isNotNull())
    return _best_worst_from_levels(levels).select("factor", "kind", "level", "test_accuracy")


def _best_worst_from_levels(levels: DataFrame) -> DataFrame:
    acc = F.round("test_accuracy", 12)
    item = F.struct("level", "test_accuracy", "test_macro_f1")
    ext = levels.groupBy("factor").agg(
        F.min_by(item, F.struct((-acc).alias("k"), F.col("level"))).alias("best"),
        F.min_by(item, F.struct(acc.alias("k"), F.col("level"))).alias("worst"))
    wanted = (F.col("factor") != "model") | (F.col("x.kind") == "best")
    return (ext.select("factor", F.explode(F.array(
        F.struct(F.lit("best").alias("kind"), F.col("best").alias("v")),
        F.struct(F.lit("worst").alias("kind"), F.col("worst").alias("v")))).alias("x"))
            .filter(wanted)
            .select("factor", F.col("x.kind").alias("kind"), F.col("x.v.level").alias("level"),
                    F.col("x.v.test_accuracy").alias("test_accuracy"),
                    F.col("x.v.test_macro_f1").alias("test_macro_f1")))


def findings(runs: DataFrame) -> DataFrame:
    """Headline facts: best and worst run, best model, best and worst scenario and preset.

    Both parts read one prepared run table, so the run table is scanned and
    its re-runs resolved once; the two aggregates share that exchange.
    """
    prepared = prepare_runs(runs, BEST_WORST_COLUMNS)
    run_rows = _best_worst_rows(prepared).select(
        F.lit("run").alias("factor"), "kind", F.col("run_id").alias("level"),
        "test_accuracy", "test_macro_f1")
    levels = factor_levels(prepared).filter(F.col("test_accuracy").isNotNull())
    return run_rows.unionByName(_best_worst_from_levels(levels))


def extreme_run_confusion(runs: DataFrame, matrix_cells: DataFrame) -> DataFrame:
    """Stored matrix cells of the best and worst run; runs without a file give no rows.

    Files are matched by run id, never by the stored path text. The two
    extreme runs are a table of at most two rows, so it is broadcast.
    """
    ext = best_worst_run(runs).select("kind", "run_id")
    return (matrix_cells.join(F.broadcast(ext), "run_id")
            .select("kind", "run_id", "true_class", "predicted_class", "n"))


def approx_accuracy_quantiles(runs: DataFrame, probs=(0.1, 0.5, 0.9),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate accuracy quantiles per (scenario, preset).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches map-side, so groups of any size cost the same memory. Its default
    accuracy of 10,000 keeps the rank error under 1/10,000 of a group.
    """
    prepared = prepare_runs(runs, ("experiment", "augmentation")).filter(
        F.col("experiment").isNotNull() & F.col("augmentation").isNotNull()
        & F.col("test_accuracy").isNotNull())
    q = F.percentile_approx("test_accuracy", list(probs), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probs]
    agg = prepared.groupBy("experiment", "augmentation").agg(
        F.count(F.lit(1)).alias("n_runs"), q.alias("_q"))
    return agg.select("experiment", "augmentation", "n_runs",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# ------------------------------------------------- DuckDB statements of the same results

# NaN metrics become null; isfinite is used because it is also false for NaN.
PREPARED_RUNS_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY finished_at DESC,
        coalesce(isfinite(test_accuracy), false) DESC,
        CASE WHEN isfinite(test_accuracy) THEN test_accuracy END DESC NULLS LAST,
        coalesce(isfinite(test_macro_f1), false) DESC,
        CASE WHEN isfinite(test_macro_f1) THEN test_macro_f1 END DESC NULLS LAST) AS rn
    FROM run_results) WHERE rn = 1
),
prepared AS (
  SELECT run_id, lower(trim(model)) AS model, upper(trim(experiment)) AS experiment,
         upper(trim(augmentation)) AS augmentation,
         CASE WHEN isfinite(test_accuracy) THEN test_accuracy END AS test_accuracy,
         CASE WHEN isfinite(test_macro_f1) THEN test_macro_f1 END AS test_macro_f1,
         CASE WHEN isfinite(train_time_sec) THEN train_time_sec END AS train_time_sec,
         epochs
  FROM latest
),
levels AS (
  SELECT factor, level, count(*)::BIGINT AS n_runs, round(avg(test_accuracy), 12) AS test_accuracy,
         round(avg(test_macro_f1), 12) AS test_macro_f1 FROM (
    SELECT 'model' AS factor, model AS level, test_accuracy, test_macro_f1 FROM prepared
    UNION ALL SELECT 'experiment', experiment, test_accuracy, test_macro_f1 FROM prepared
    UNION ALL SELECT 'augmentation', augmentation, test_accuracy, test_macro_f1 FROM prepared)
  WHERE level IS NOT NULL GROUP BY ALL
)
"""

FACTOR_SUMMARY_SQL = "WITH " + PREPARED_RUNS_SQL + """
SELECT factor, level, n_runs, test_accuracy, test_macro_f1,
       row_number() OVER (PARTITION BY factor ORDER BY round(test_accuracy, 12) DESC NULLS LAST,
                          level)::INTEGER AS rank
FROM levels
"""

GROUPED_MEANS_SQL = "WITH " + PREPARED_RUNS_SQL + """
SELECT model, experiment, coalesce(model, 'nan') || ' | ' || coalesce(experiment, 'nan') AS label,
       count(*)::BIGINT AS n_runs, round(avg(test_accuracy), 12) AS mean
FROM prepared GROUP BY model, experiment
"""

PIVOT_MEANS_SQL = "WITH " + PREPARED_RUNS_SQL + """,
long AS (
  SELECT 'test_accuracy' AS metric, experiment, augmentation, test_accuracy AS v FROM prepared
  UNION ALL SELECT 'test_macro_f1', experiment, augmentation, test_macro_f1 FROM prepared
)
SELECT * FROM (
  SELECT metric, experiment,
         round(avg(v) FILTER (WHERE augmentation = 'A1'), 12) AS A1, round(avg(v) FILTER (WHERE augmentation = 'A2'), 12) AS A2,
         round(avg(v) FILTER (WHERE augmentation = 'A3'), 12) AS A3, round(avg(v) FILTER (WHERE augmentation = 'A4'), 12) AS A4
  FROM long WHERE experiment IS NOT NULL AND augmentation IS NOT NULL GROUP BY metric, experiment)
WHERE A1 IS NOT NULL OR A2 IS NOT NULL OR A3 IS NOT NULL OR A4 IS NOT NULL
"""

RANK_RUNS_SQL = "WITH " + PREPARED_RUNS_SQL + """
SELECT run_id, test_accuracy AS value,
       row_number() OVER (ORDER BY test_accuracy ASC NULLS LAST, run_id)::BIGINT AS position
FROM prepared
"""

BEST_WORST_RUN_SQL = "WITH " + PREPARED_RUNS_SQL + """,
ok AS (SELECT * FROM prepared WHERE test_accuracy IS NOT NULL),
picked AS (
  SELECT 'best' AS kind, arg_min(run_id, (-test_accuracy, run_id)) AS run_id FROM ok
  UNION ALL SELECT 'worst', arg_min(run_id, (test_accuracy, run_id)) FROM ok
)
SELECT kind, run_id, model, experiment, augmentation, test_accuracy, test_macro_f1, train_time_sec
FROM picked JOIN prepared USING (run_id) WHERE picked.run_id IS NOT NULL
"""

BEST_WORST_LEVELS_SQL = "WITH " + PREPARED_RUNS_SQL + """,
ok AS (SELECT * FROM levels WHERE test_accuracy IS NOT NULL),
picked AS (
  SELECT factor, 'best' AS kind, arg_min(level, (-round(test_accuracy, 12), level)) AS level FROM ok GROUP BY factor
  UNION ALL
  SELECT factor, 'worst', arg_min(level, (round(test_accuracy, 12), level)) FROM ok
  WHERE factor <> 'model' GROUP BY factor
)
SELECT p.factor, p.kind, p.level, o.test_accuracy
FROM picked p JOIN ok o ON o.factor = p.factor AND o.level = p.level
"""

FINDINGS_SQL = "WITH " + PREPARED_RUNS_SQL + """,
okr AS (SELECT * FROM prepared WHERE test_accuracy IS NOT NULL),
runs_picked AS (
  SELECT 'best' AS kind, arg_min(run_id, (-test_accuracy, run_id)) AS run_id FROM okr
  UNION ALL SELECT 'worst', arg_min(run_id, (test_accuracy, run_id)) FROM okr
),
ok AS (SELECT * FROM levels WHERE test_accuracy IS NOT NULL),
picked AS (
  SELECT factor, 'best' AS kind, arg_min(level, (-round(test_accuracy, 12), level)) AS level FROM ok GROUP BY factor
  UNION ALL
  SELECT factor, 'worst', arg_min(level, (round(test_accuracy, 12), level)) FROM ok
  WHERE factor <> 'model' GROUP BY factor
)
SELECT 'run' AS factor, r.kind, r.run_id AS level, p.test_accuracy, p.test_macro_f1
FROM runs_picked r JOIN prepared p USING (run_id)
UNION ALL
SELECT p.factor, p.kind, p.level, o.test_accuracy, o.test_macro_f1
FROM picked p JOIN ok o ON o.factor = p.factor AND o.level = p.level
"""

EXTREME_RUN_CONFUSION_SQL = "WITH " + PREPARED_RUNS_SQL + """,
ok AS (SELECT * FROM prepared WHERE test_accuracy IS NOT NULL),
picked AS (
  SELECT 'best' AS kind, arg_min(run_id, (-test_accuracy, run_id)) AS run_id FROM ok
  UNION ALL SELECT 'worst', arg_min(run_id, (test_accuracy, run_id)) FROM ok
),
cells AS (""" + READ_CONFUSION_MATRICES_SQL + """)
SELECT p.kind, c.run_id, c.true_class, c.predicted_class, c.n FROM picked p JOIN cells c USING (run_id)
"""

SCENARIO_GAPS_SQL = "WITH " + PREPARED_RUNS_SQL + """,
w AS (
  SELECT model, augmentation,
         round(avg(test_accuracy) FILTER (WHERE experiment = 'E1'), 12) AS E1,
         round(avg(test_accuracy) FILTER (WHERE experiment = 'E2'), 12) AS E2,
         round(avg(test_accuracy) FILTER (WHERE experiment = 'E3'), 12) AS E3,
         round(avg(test_accuracy) FILTER (WHERE experiment = 'E4'), 12) AS E4
  FROM prepared
  WHERE model IS NOT NULL AND augmentation IS NOT NULL AND test_accuracy IS NOT NULL
    AND experiment IN ('E1', 'E2', 'E3', 'E4')
  GROUP BY model, augmentation
)
SELECT model, augmentation, E1, E2, E3, E4, round(E2 - E3, 12) AS synthetic_gap,
       round(E4 - E3, 12) AS matched_gap, round(E1 - E3, 12) AS combined_gain
FROM w
"""
