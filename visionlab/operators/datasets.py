"""Training sets: splits, labels, checks and the E1-E4 scenario membership.

A sample table has at least ``sample_id``, ``split`` and ``class_name``.
Scenarios are expressed as a *membership* table (experiment, role, sample)
instead of copies of the data: E1 is real plus synthetic, E2 synthetic only,
E3 real only and E4 a seeded synthetic sample as large as the real split.
Every experiment shares the same test rows. Features, images or tensors are
joined to the membership only when a job needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.hashing import seeded_md5, seeded_uniform
from .ranking import global_positions, hash_positions

REAL, SYNTHETIC, TEST = "train_real", "train_synthetic", "test_fixed"
SPLITS = (REAL, SYNTHETIC, TEST)
SEED = 42


class DataCheckError(ValueError):
    """A scenario cannot be built because the data fails a precondition."""


# ---------------------------------------------------------------- labels


def class_labels(samples: DataFrame, split: str | None = None) -> DataFrame:
    """``class_name, label``: the 0-based place of each class in binary name order, optionally of one split.

    The names are numbered together, but there is one row per class, not per sample.
    """
    src = samples if split is None else samples.filter(F.col("split") == split)
    names = src.select("class_name").where(F.col("class_name").isNotNull()).distinct()
    place = F.row_number().over(Window.orderBy("class_name"))
    return names.select("class_name", (place - 1).cast("int").alias("label"))


def class_names(samples: DataFrame, split: str | None = None) -> list[str]:
    """The class names in label order, for jobs whose K x K result needs them on the driver anyway."""
    return [r["class_name"] for r in class_labels(samples, split).orderBy("label").collect()]


def with_labels(samples: DataFrame, labels: DataFrame) -> DataFrame:
    """``samples`` with the ``label`` of their class last; rows of other classes are dropped."""
    return samples.join(labels, "class_name").select(*samples.columns, "label")


def encode_labels(features: DataFrame, class_split: str = TEST) -> DataFrame:
    """sample_id, class_name, label with classes taken from the test split."""
    return with_labels(features, class_labels(features, class_split)).select("sample_id", "class_name", "label")


# ---------------------------------------------------------------- splits


def select_split(samples: DataFrame, split: str = SYNTHETIC) -> DataFrame:
    """Rows of one split: synthetic (E2), real (E3) or the fixed test set."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {', '.join(SPLITS)}")
    return samples.filter(F.col("split") == split).select("sample_id", "split", "class_name")


def union_splits(samples: DataFrame) -> DataFrame:
    """E1 training rows: all real plus all synthetic rows, nothing removed."""
    return samples.filter(F.col("split").isin(REAL, SYNTHETIC)).select("sample_id", "split", "class_name")


def split_counts(samples: DataFrame, splits=SPLITS) -> DataFrame:
    """Rows per expected split (0 when absent) and a grand total with split null.

    One global aggregate with one counter per split, merged map-side.
    """
    counts = samples.agg(*[F.count_if(F.col("split") == s).alias(s) for s in splits])
    rows = F.array(*[F.struct(F.lit(s).alias("split"), F.col(s).alias("n_images")) for s in splits],
                   F.struct(F.lit(None).cast("string").alias("split"),
                            sum((F.col(s) for s in splits), F.lit(0)).alias("n_images")))
    return counts.select(F.explode(rows).alias("r")).select(
        "r.split", F.col("r.n_images").cast("bigint").alias("n_images"))


def check_splits(samples: DataFrame) -> DataFrame:
    """The five scenario preconditions as (check, passed) rows with the split sizes."""
    c = samples.agg(F.count_if(F.col("split") == REAL).alias("n_real"),
                    F.count_if(F.col("split") == SYNTHETIC).alias("n_synthetic"),
                    F.count_if(F.col("split") == TEST).alias("n_test"))
    r, s, t = F.col("n_real"), F.col("n_synthetic"), F.col("n_test")
    checks = [("train_real_exists", r > 0), ("train_synthetic_exists", s > 0),
              ("test_fixed_exists", t > 0), ("real_nonempty", r > 0),
              ("synthetic_covers_real", s >= r)]
    rows = F.array(*[F.struct(F.lit(n).alias("check"), p.alias("passed")) for n, p in checks])
    return c.select(F.explode(rows).alias("x"), "n_real", "n_synthetic", "n_test").select(
        F.col("x.check").alias("check"), F.col("x.passed").alias("passed"),
        F.col("n_real").cast("bigint").alias("n_real"),
        F.col("n_synthetic").cast("bigint").alias("n_synthetic"),
        F.col("n_test").cast("bigint").alias("n_test"))


def class_mismatches(samples: DataFrame, splits=SPLITS) -> DataFrame:
    """(split, class) pairs missing from a split although the class occurs in another.

    Each class collects the set of splits it appears in (at most three
    values), and the missing ones are the difference to the expected list.
    """
    present = (samples.filter(F.col("split").isin(*splits))
               .groupBy("class_name").agg(F.collect_set("split").alias("present")))
    expected = F.array(*[F.lit(s) for s in splits])
    return present.select(F.explode(F.array_except(expected, F.col("present"))).alias("split"),
                          "class_name")


def assert_scenario_checks(samples: DataFrame, compare_classes: bool = True) -> dict:
    """Raise DataCheckError when a split check or the class-list check fails."""
    rows = check_splits(samples).collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise DataCheckError("failed split checks: " + ", ".join(failed))
    if compare_classes:
        missing = class_mismatches(samples)
        n = missing.count()
        if n:
            pairs = ", ".join(f"{r['split']}/{r['class_name']}" for r in missing.orderBy("split", "class_name").limit(20).collect())
            raise DataCheckError(f"class lists differ between splits: {n} missing, such as {pairs}")
    r = rows[0]
    return {"n_real": r["n_real"], "n_synthetic": r["n_synthetic"], "n_test": r["n_test"]}


# ---------------------------------------------------------------- sampling and batches


def size_matched_sample(samples: DataFrame, seed: int = SEED, n: int | None = None) -> DataFrame:
    """E4: the n synthetic rows with the smallest seeded md5, n = number of real rows.

    Not stratified by class and without real rows. The order key is
    md5('seed:sample_id:match'), ties by sample_id, so the sample does not
    depend on partitioning or input order. Ranks are computed per hash
    bucket, never in one task.
    """
    if n is None:
        sizes = samples.agg(F.count_if(F.col("split") == REAL).alias("r"),
                            F.count_if(F.col("split") == SYNTHETIC).alias("s")).first()
        n, n_syn = sizes["r"], sizes["s"]
        if n == 0:
            raise DataCheckError("train_real is empty; E4 needs at least one real sample")
        if n_syn < n:
            raise DataCheckError(f"train_synthetic has {n_syn} rows, fewer than the {n} real rows")
    syn = (samples.filter(F.col("split") == SYNTHETIC)
           .withColumn("_h", seeded_md5(seed, F.col("sample_id"), "match")))
    ranked = hash_positions(syn, "_h", ["sample_id"], "position", limit=n)
    return ranked.drop("_h")


def epoch_batches(samples: DataFrame, epochs: int = 20, batch_size: int = 128,
                  seed: int = SEED) -> DataFrame:
    """Batch assignment: a fresh seeded order of the training rows every epoch.

    Training rows of E1 get, per epoch 1..epochs, a 0-based position by
    md5('seed:sample_id:epoch:shuffle') and batch = position div batch_size,
    so every batch is full except possibly the last. Test rows get epoch 0
    and keep the order (class_name, sample_id).
    """
    train = (samples.filter(F.col("split").isin(REAL, SYNTHETIC)).select("sample_id")
             .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
             .withColumn("_h", seeded_md5(seed, F.col("sample_id"), F.col("epoch"), "shuffle")))
    train_pos = hash_positions(train, "_h", ["sample_id"], "_p", group_cols=["epoch"])
    test = samples.filter(F.col("split") == TEST).select("sample_id", "class_name")
    test_pos = global_positions(test, ["class_name", "sample_id"], "_p").withColumn("epoch", F.lit(0))
    both = train_pos.select("epoch", "sample_id", "_p").unionByName(test_pos.select("epoch", "sample_id", "_p"))
    pos = (F.col("_p") - 1).cast("bigint")
    return both.select(F.col("epoch").cast("int").alias("epoch"), "sample_id", pos.alias("position"),
                       F.floor(pos / batch_size).cast("bigint").alias("batch"))


def augmentation_draws(samples: DataFrame, epochs: int = 20, seed: int = SEED) -> DataFrame:
    """Every random parameter of preset A2 per E1 training sample and epoch."""
    train = (samples.filter(F.col("split").isin(REAL, SYNTHETIC)).select("sample_id")
             .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))))
    def u(tag):
        return seeded_uniform(seed, F.col("sample_id"), F.col("epoch"), tag)

    return train.select("sample_id", F.col("epoch").cast("int").alias("epoch"),
                        (u("flip") < 0.5).alias("flip"), (F.lit(-15.0) + 30.0 * u("rotate")).alias("angle"))


# ---------------------------------------------------------------- scenarios


def scenario_membership(samples: DataFrame, seed: int = SEED, check: bool = True,
                        extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """experiment, role, sample_id, class_name (+ extra_cols) for E1-E4.

    One scan tags every real, synthetic and test row with the experiments it
    belongs to; the E4 sample is added from ``size_matched_sample``. Fails
    with no rows when a precondition does not hold.
    """
    if check:
        sizes = assert_scenario_checks(samples)
        n = sizes["n_real"]
    else:
        n = None
    cols = ["sample_id", "class_name", *extra_cols]
    split = F.col("split")
    tags = (F.when(split == REAL, F.array(*[F.struct(F.lit(e).alias("experiment"), F.lit("train").alias("role"))
                                           for e in ("E1", "E3")]))
            .when(split == SYNTHETIC, F.array(*[F.struct(F.lit(e).alias("experiment"), F.lit("train").alias("role"))
                                                for e in ("E1", "E2")]))
            .when(split == TEST, F.array(*[F.struct(F.lit(e).alias("experiment"), F.lit("test").alias("role"))
                                           for e in ("E1", "E2", "E3", "E4")])))
    tagged = (samples.filter(split.isin(*SPLITS))
              .select(F.explode(tags).alias("t"), *cols)
              .select("t.experiment", "t.role", *cols))
    e4 = size_matched_sample(samples, seed, n).select(
        F.lit("E4").alias("experiment"), F.lit("train").alias("role"), *cols)
    return tagged.unionByName(e4)


def build_scenarios(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Membership of E1-E4 and the shared test rows, after the split checks."""
    return scenario_membership(features, seed).select("experiment", "role", "sample_id", "class_name")


def scenario_class_counts(membership: DataFrame) -> DataFrame:
    """Rows per (experiment, role, class) and their share of the (experiment, role)."""
    counts = membership.groupBy("experiment", "role", "class_name").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("experiment", "role"))
    return counts.withColumn("share", F.col("n_rows") / total)


def scenario_class_balance(membership: DataFrame) -> DataFrame:
    """Per scenario's training rows: classes present, smallest and largest class share.

    Shows how far the unstratified E4 sample drifts from the class balance of
    the synthetic split it is drawn from.
    """
    counts = scenario_class_counts(membership.filter(F.col("role") == "train"))
    return counts.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_classes"), F.sum("n_rows").alias("n_rows"),
        F.min("share").alias("min_share"), F.max("share").alias("max_share"),
        (F.max("share") / F.min("share")).alias("imbalance"))


# ------------------------------------------------- DuckDB statements of the same results

ENCODE_LABELS_SQL = """
WITH classes AS (
  SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INTEGER AS label
  FROM (SELECT DISTINCT class_name FROM features WHERE split = 'test_fixed')
)
SELECT f.sample_id, f.class_name, c.label FROM features f JOIN classes c USING (class_name)
"""

SELECT_SPLIT_SQL = """
SELECT sample_id, split, class_name FROM features WHERE split = 'train_synthetic'
"""

UNION_SPLITS_SQL = """
SELECT sample_id, split, class_name FROM features WHERE split IN ('train_real', 'train_synthetic')
"""

SPLIT_COUNTS_SQL = """
WITH s(split) AS (VALUES ('train_real'), ('train_synthetic'), ('test_fixed')),
c AS (SELECT s.split, count(f.sample_id)::BIGINT AS n_images FROM s LEFT JOIN features f USING (split) GROUP BY s.split)
SELECT split, n_images FROM c UNION ALL SELECT NULL, sum(n_images)::BIGINT FROM c
"""

CHECK_SPLITS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE split = 'train_real')::BIGINT AS n_real,
         count(*) FILTER (WHERE split = 'train_synthetic')::BIGINT AS n_synthetic,
         count(*) FILTER (WHERE split = 'test_fixed')::BIGINT AS n_test FROM features
)
SELECT 'train_real_exists' AS "check", n_real > 0 AS passed, n_real, n_synthetic, n_test FROM c
UNION ALL SELECT 'train_synthetic_exists', n_synthetic > 0, n_real, n_synthetic, n_test FROM c
UNION ALL SELECT 'test_fixed_exists', n_test > 0, n_real, n_synthetic, n_test FROM c
UNION ALL SELECT 'real_nonempty', n_real > 0, n_real, n_synthetic, n_test FROM c
UNION ALL SELECT 'synthetic_covers_real', n_synthetic >= n_real, n_real, n_synthetic, n_test FROM c
"""

CLASS_MISMATCHES_SQL = """
WITH s(split) AS (VALUES ('train_real'), ('train_synthetic'), ('test_fixed')),
k AS (SELECT DISTINCT class_name FROM features WHERE split IN ('train_real', 'train_synthetic', 'test_fixed')),
seen AS (SELECT DISTINCT split, class_name FROM features)
SELECT s.split, k.class_name FROM s, k
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.split = s.split AND seen.class_name = k.class_name)
"""

SIZE_MATCHED_SAMPLE_SQL = """
SELECT sample_id, class_name, position FROM (
  SELECT sample_id, class_name,
         row_number() OVER (ORDER BY md5('42:' || sample_id || ':match'), sample_id)::BIGINT AS position
  FROM features WHERE split = 'train_synthetic')
WHERE position <= (SELECT count(*) FROM features WHERE split = 'train_real')
"""

EPOCH_BATCHES_SQL = """
WITH train AS (
  SELECT e.epoch::INTEGER AS epoch, sample_id,
         (row_number() OVER (PARTITION BY e.epoch
            ORDER BY md5('42:' || sample_id || ':' || e.epoch || ':shuffle'), sample_id) - 1)::BIGINT AS position
  FROM features, range(1, 21) e(epoch) WHERE split IN ('train_real', 'train_synthetic')
),
test AS (
  SELECT 0 AS epoch, sample_id, (row_number() OVER (ORDER BY class_name, sample_id) - 1)::BIGINT AS position
  FROM features WHERE split = 'test_fixed'
)
SELECT epoch, sample_id, position, (position // 128)::BIGINT AS batch FROM train
UNION ALL SELECT epoch, sample_id, position, (position // 128)::BIGINT FROM test
"""

AUGMENTATION_DRAWS_SQL = """
WITH t AS (
  SELECT sample_id, e.epoch::INTEGER AS epoch FROM features, range(1, 21) e(epoch)
  WHERE split IN ('train_real', 'train_synthetic')
),
u AS (
  SELECT sample_id, epoch,
    ('0x' || substr(md5('42:' || sample_id || ':' || epoch || ':flip'), 1, 8))::BIGINT / 4294967296.0 AS u_flip,
    ('0x' || substr(md5('42:' || sample_id || ':' || epoch || ':rotate'), 1, 8))::BIGINT / 4294967296.0 AS u_rot
  FROM t
)
SELECT sample_id, epoch, u_flip < 0.5 AS flip, -15.0 + 30.0 * u_rot AS angle FROM u
"""

BUILD_SCENARIOS_SQL = """
WITH e4 AS (""" + SIZE_MATCHED_SAMPLE_SQL + """)
SELECT 'E1' AS experiment, 'train' AS role, sample_id, class_name FROM features WHERE split IN ('train_real', 'train_synthetic')
UNION ALL SELECT 'E2', 'train', sample_id, class_name FROM features WHERE split = 'train_synthetic'
UNION ALL SELECT 'E3', 'train', sample_id, class_name FROM features WHERE split = 'train_real'
UNION ALL SELECT 'E4', 'train', sample_id, class_name FROM e4
UNION ALL SELECT e.x, 'test', sample_id, class_name FROM features, (VALUES ('E1'), ('E2'), ('E3'), ('E4')) e(x)
WHERE split = 'test_fixed'
"""

SCENARIO_CLASS_COUNTS_SQL = """
WITH m AS (""" + BUILD_SCENARIOS_SQL + """),
c AS (SELECT experiment, role, class_name, count(*)::BIGINT AS n_rows FROM m GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY experiment, role) AS share FROM c
"""

SCENARIO_CLASS_BALANCE_SQL = "WITH c AS (" + SCENARIO_CLASS_COUNTS_SQL + """)
SELECT experiment, count(*)::BIGINT AS n_classes, sum(n_rows)::BIGINT AS n_rows, min(share) AS min_share,
       max(share) AS max_share, max(share) / min(share) AS imbalance
FROM c WHERE role = 'train' GROUP BY experiment
"""
