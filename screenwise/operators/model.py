"""No-show classifier: features, class weights, stratified folds, MLlib fits,
held-out evaluation and scoring.

Model rows are master-table rows with a known age and lead time; every status
is kept, so cancelled and scheduled visits are negatives.  Features are the two
numerics standardized with the population deviation and one 0/1 indicator per
sorted level of six categoricals (null read as 'Unknown'; an unseen level is
all zeros).  Preprocessing is fitted by one aggregation that returns only the
means, deviations and level lists; the feature vector is then a plain column
expression, so encoding stays inside whole-stage codegen.

The logistic model minimizes ``½‖w‖² + C Σ weightᵢ·loglossᵢ`` with an
unpenalized intercept (C = 1).  Models of several folds or years are fitted
together (:mod:`screenwise.functions.logistic`).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel, DecisionTreeRegressor, IsotonicRegression, IsotonicRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from ..functions.logistic import LinearModel, Training, fit_together
from ..functions.ranking import ranking_metrics
from ..sources.store import materialize
from .risk import risk_tier
from .sql_fragments import MASTER_CTE

NUMERIC_FEATURES = ("age", "lead_time_days")
CATEGORICAL_FEATURES = ("gender", "ethnicity", "education_level", "coverage_type", "facility_type", "specialty")
LABEL = "no_show"
UNKNOWN = "Unknown"
MODEL_MASTER_COLUMNS = ("appointment_id", "status", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL)

# How the reports call the model's inputs; a category's level follows its input's name.
INPUT_LABELS = {
    "age": "Patient Age", "lead_time_days": "Lead Time (days)", "gender": "Gender", "education_level": "Edu",
    "coverage_type": "Insurance", "facility_type": "Facility",
}
LEVEL_LABELS = {"F": "Female", "M": "Male"}

# Raise when the features or fits change in a way that the settings below don't show.
MODEL_VERSION = 5
C = 1.0
TREE_MAX_DEPTH = 4
TREE_MIN_LEAF_ROWS = 20
TREE_MAX_BINS = 256
SEED = 42
FOLDS = 5
# Rows per (class, bucket) task when numbering rows for folds.
ROWS_PER_FOLD_BUCKET = 1_000_000
# Training rows per partition of a fit.  Each optimizer iteration is one Spark
# job over the cached instances, so partitions follow the data size rather
# than the input's file layout.
ROWS_PER_FIT_PARTITION = 200_000
# So many trees are fitted at a time, as with the ``parallelism`` of MLlib's
# CrossValidator.  Each holds its own copy of the training rows in memory, so
# there are fewer when all together would hold more rows per core than this.
CV_PARALLELISM = 6
ROWS_HELD_PER_CORE = 2_000_000


def settings_key() -> str:
    """Names the settings that fitted models depend on."""
    settings = (MODEL_VERSION, C, TREE_MAX_DEPTH, TREE_MIN_LEAF_ROWS, TREE_MAX_BINS, SEED, FOLDS)
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:8]


def model_rows(master: DataFrame, keep_null_numeric: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Master rows shaped for the model: key, raw status, features and label, and the columns in ``also``."""
    df = master.select(*MODEL_MASTER_COLUMNS, *also)
    if not keep_null_numeric:
        df = df.where(F.col("age").isNotNull() & F.col("lead_time_days").isNotNull())
    return df.select(
        "appointment_id",
        "status",
        *NUMERIC_FEATURES,
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in CATEGORICAL_FEATURES],
        F.col(LABEL).cast("int").alias(LABEL),
        *also,
    )


def prepare_features(master: DataFrame) -> DataFrame:
    """Model rows with the eight features and the label."""
    return model_rows(master).drop("status")


PREPARE_FEATURES_SQL = f"""
WITH {MASTER_CTE}
SELECT appointment_id, age, lead_time_days,
       {", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in CATEGORICAL_FEATURES)}, no_show
FROM master WHERE age IS NOT NULL AND lead_time_days IS NOT NULL
"""


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing: numeric means and deviations, sorted category levels."""

    means: dict[str, float]
    sds: dict[str, float]
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        return [*NUMERIC_FEATURES, *[f"{c}_{lvl}" for c in CATEGORICAL_FEATURES for lvl in self.levels[c]]]

    def feature_columns(self) -> list[Column]:
        """One double column expression per feature, in ``feature_names`` order."""
        cols = [(F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.sds[c]) for c in NUMERIC_FEATURES]
        for c in CATEGORICAL_FEATURES:
            cols.extend(F.when(F.col(c) == lvl, 1.0).otherwise(0.0) for lvl in self.levels[c])
        return cols

    def places(self) -> Column:
        """Which indicators are 1, as places in ``feature_names``: one for each category, all of whose levels are known."""
        places, start = [], len(NUMERIC_FEATURES)
        for c in CATEGORICAL_FEATURES:
            levels = [F.lit(value) for place, level in enumerate(self.levels[c], start) for value in (level, place)]
            places.append(F.element_at(F.create_map(*levels), F.col(c)))
            start += len(self.levels[c])
        return F.array(*places)

    def features(self) -> Column:
        """The feature vector as ``array<double>``."""
        return F.array(*self.feature_columns())


def fit_encoding(rows: DataFrame) -> Encoding:
    """Fit scaling and levels in one aggregation.

    Level lists are the sorted distinct values of each categorical column —
    the model's vocabulary, bounded by the domain, not by the row count.
    """
    aggs = []
    for c in NUMERIC_FEATURES:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"sd_{c}")]
    aggs += [F.sort_array(F.collect_set(c)).alias(f"levels_{c}") for c in CATEGORICAL_FEATURES]
    stats = rows.agg(*aggs).first()
    if stats is None or stats[f"mean_{NUMERIC_FEATURES[0]}"] is None:
        raise ValueError("no model rows to fit")
    means = {c: float(stats[f"mean_{c}"]) for c in NUMERIC_FEATURES}
    sds = {c: (float(stats[f"sd_{c}"]) or 1.0) for c in NUMERIC_FEATURES}
    levels = {c: list(stats[f"levels_{c}"]) for c in CATEGORICAL_FEATURES}
    return Encoding(means, sds, levels)


def feature_matrix(rows: DataFrame, encoding: Encoding | None = None) -> DataFrame:
    """``appointment_id, features, feature_names, no_show`` with the encoding fitted on ``rows``."""
    enc = encoding or fit_encoding(rows)
    names = F.array(*[F.lit(n) for n in enc.feature_names])
    return rows.select("appointment_id", enc.features().alias("features"), names.alias("feature_names"), LABEL)


def _feature_matrix_sql() -> str:
    levels = ", ".join(f"list_sort(list(DISTINCT {c})) AS l_{c}" for c in CATEGORICAL_FEATURES)
    onehots = " || ".join(
        f"list_transform(s.l_{c}, lambda x: CASE WHEN r.{c} = x THEN 1.0 ELSE 0.0 END)" for c in CATEGORICAL_FEATURES
    )
    names = " || ".join(f"list_transform(s.l_{c}, lambda x: '{c}_' || x)" for c in CATEGORICAL_FEATURES)
    return f"""
WITH r AS ({PREPARE_FEATURES_SQL}),
s AS (
    SELECT avg(age) AS m_age, coalesce(nullif(stddev_pop(age), 0), 1) AS s_age,
           avg(lead_time_days) AS m_lead, coalesce(nullif(stddev_pop(lead_time_days), 0), 1) AS s_lead, {levels}
    FROM r
)
SELECT r.appointment_id,
       CAST([(CAST(r.age AS DOUBLE) - s.m_age) / s.s_age, (CAST(r.lead_time_days AS DOUBLE) - s.m_lead) / s.s_lead]
            || {onehots} AS DOUBLE[]) AS features,
       ['age', 'lead_time_days'] || {names} AS feature_names, r.no_show
FROM r, s
"""


FEATURE_MATRIX_SQL = _feature_matrix_sql()


def standardize_numeric(rows: DataFrame, encoding: Encoding) -> DataFrame:
    """Numeric features as z-scores with the fitted mean and population deviation (0 read as 1)."""
    return rows.select(
        *[c for c in rows.columns if c not in NUMERIC_FEATURES],
        *[((F.col(c).cast("double") - F.lit(encoding.means[c])) / F.lit(encoding.sds[c])).alias(c)
          for c in NUMERIC_FEATURES],
    )


def one_hot_encode(rows: DataFrame, encoding: Encoding) -> DataFrame:
    """One 0/1 column ``<column>_<level>`` per fitted level; an unseen level is all zeros."""
    onehot = [
        F.when(F.col(c) == lvl, 1.0).otherwise(0.0).alias(f"{c}_{lvl}")
        for c in CATEGORICAL_FEATURES
        for lvl in encoding.levels[c]
    ]
    return rows.select(*[c for c in rows.columns if c not in CATEGORICAL_FEATURES], *onehot)


def class_counts(rows: DataFrame) -> dict[int, int]:
    """Rows per label value (at most two numbers reach the Spark driver)."""
    return {int(r[LABEL]): int(r["n"]) for r in rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}


def balanced_weights(rows: DataFrame) -> DataFrame:
    """Add ``weight = n / (2·n_class)``; fails when a class is absent."""
    counts = class_counts(rows)
    if len(counts) < 2:
        raise ValueError("balanced weights need both classes among the model rows")
    n = sum(counts.values())
    weight = F.lit(None).cast("double")
    for label, n_c in counts.items():
        weight = F.when(F.col(LABEL) == label, F.lit(n / (2.0 * n_c))).otherwise(weight)
    return rows.withColumn("weight", weight)


BALANCED_WEIGHTS_SQL = f"""
WITH r AS ({PREPARE_FEATURES_SQL}),
c AS (SELECT no_show, count(*) AS n_c FROM r GROUP BY no_show)
SELECT r.appointment_id, r.no_show, (SELECT count(*) FROM r) / (2.0 * c.n_c) AS weight
FROM r JOIN c ON c.no_show = r.no_show
"""


def stratified_folds(rows: DataFrame, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one.

    Rows are ordered within their class by a seeded hash of the row (then its
    columns), numbered, and dealt round-robin into folds.  The numbering is
    distributed: rows fall into hash-range buckets, bucket sizes are totalled
    into a small table whose running sums give each bucket's first number, and
    a window partitioned by (class, bucket) numbers the rows inside it.  The
    result depends on the seed and the rows only, not on partitioning.
    """
    counts = class_counts(rows)
    if len(counts) < 2 or min(counts.values()) < k:
        raise ValueError(f"stratified folds need at least {k} rows in each of both classes")
    n_buckets = max(1, math.ceil(max(counts.values()) / ROWS_PER_FOLD_BUCKET))
    order_cols = ["appointment_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]  # whatever else rows carry
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in order_cols])
    # Range buckets of the hash: monotone in it, so the numbering follows the
    # hash order whatever the number of buckets.
    bucket = F.least(
        F.floor((F.col("_h").cast("double") / F.lit(2.0**64) + F.lit(0.5)) * F.lit(n_buckets)).cast("int"),
        F.lit(n_buckets - 1),
    )
    hashed = rows.withColumn("_h", h).withColumn("_b", bucket)
    sizes = hashed.groupBy(LABEL, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # Window over the bucket-size table: at most 2 * n_buckets rows.
    before = Window.partitionBy(LABEL).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(LABEL, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(LABEL, "_b").orderBy("_h", *order_cols)
    numbered = hashed.join(offsets, [LABEL, "_b"], "inner").withColumn(
        "_rank", F.col("_off") + F.row_number().over(within) - 1
    )
    return numbered.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_h", "_b", "_off", "_rank")


@dataclass
class FittedModel:
    """A fitted estimator with the preprocessing it was trained with."""

    encoding: Encoding
    model: LinearModel | DecisionTreeRegressionModel

    def transform(self, rows: DataFrame) -> DataFrame:
        """Score rows (features computed from raw columns); adds ``probability`` as a double.

        The logistic model is applied as its closed form, a column expression
        over the raw features, so scoring stays inside whole-stage codegen and
        never serializes the fitted model into tasks.
        """
        if isinstance(self.model, LinearModel):
            return rows.withColumn("probability", linear_probability(self))
        vec = array_to_vector(self.encoding.features()).alias("features")
        return self.model.transform(rows.select("*", vec)).withColumnRenamed("prediction", "probability").drop("features")


def _fit_tasks(rows: DataFrame, n: int) -> int:
    """Tasks for a pass over ``n`` training rows."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(n / ROWS_PER_FIT_PARTITION), min(cores, math.ceil(n / 10_000)))


@dataclass(frozen=True)
class TrainingPart:
    """What a model needs to know about its training rows before it is fitted."""

    parts: frozenset[int]
    encoding: Encoding
    counts: dict[int, int]


def training_parts(rows: DataFrame, part: str, groups: Sequence[Iterable[int]]) -> list[TrainingPart]:
    """The encoding and class counts of several groups of parts, from one aggregation.

    All encodings share the levels of all rows; a level that a group doesn't have is
    a column of zeros there and gets the coefficient zero.
    """
    aggs = [F.count("*").alias("n")]
    for c in NUMERIC_FEATURES:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.var_pop(c).alias(f"var_{c}")]
    aggs += [F.collect_set(c).alias(f"levels_{c}") for c in CATEGORICAL_FEATURES]
    stats = rows.groupBy(F.col(part).alias("part"), LABEL).agg(*aggs).collect()  # two rows per part
    levels = {c: sorted({level for r in stats for level in r[f"levels_{c}"]}) for c in CATEGORICAL_FEATURES}
    found = []
    for group in map(frozenset, groups):
        own = [r for r in stats if r["part"] in group]
        counts = {label: sum(r["n"] for r in own if r[LABEL] == label) for label in (0, 1)}
        if not all(counts.values()):
            raise ValueError("a no-show model needs both classes among its training rows")
        n, means, sds = sum(counts.values()), {}, {}
        for c in NUMERIC_FEATURES:
            means[c] = sum(r["n"] * r[f"mean_{c}"] for r in own) / n
            sd = math.sqrt(sum(r["n"] * (r[f"var_{c}"] + (r[f"mean_{c}"] - means[c]) ** 2) for r in own) / n)
            sds[c] = sd if sd > 1e-9 * abs(means[c]) else 1.0
        found.append(TrainingPart(group, Encoding(means, sds, levels), counts))
    return found


def fit_logistic_models(rows: DataFrame, part: str, trainings: Sequence[TrainingPart]) -> list[FittedModel]:
    """One logistic model per training part, with balanced weights, all fitted in the same passes over ``rows``."""
    encoding = trainings[0].encoding  # of which only the levels count here, and all trainings share them
    design = rows.select(
        "appointment_id", F.col(part).cast("int").alias("part"), F.col(LABEL).cast("int").alias("label"),
        F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES]).alias("numbers"), encoding.places().alias("places"),
    )
    # Dealt by key: dealt in turn, all rows of a task would be sorted first.
    design = design.repartition(_fit_tasks(rows, sum(trainings[-1].counts.values())), "appointment_id").persist()
    batch = [
        Training(
            t.parts, *(np.array([values[c] for c in NUMERIC_FEATURES]) for values in (t.encoding.means, t.encoding.sds)),
            tuple(sum(t.counts.values()) / (2.0 * t.counts[label]) for label in (0, 1)),
        )
        for t in trainings
    ]
    try:
        models = fit_together(design, batch, len(encoding.feature_names), C)
        return [FittedModel(t.encoding, model) for t, model in zip(trainings, models, strict=True)]
    finally:
        design.unpersist()


def fit_logistic_model(rows: DataFrame) -> FittedModel:
    """Fit encoding, balanced weights and the L2-penalized logistic model on ``rows``."""
    whole = rows.withColumn("part", F.lit(0))
    return fit_logistic_models(whole, "part", training_parts(whole, "part", [[0]]))[0]


def tree_points(rows: DataFrame, encoding: Encoding, also: Sequence[str] = ()) -> DataFrame:
    """Label and feature vector of each row, as MLlib's trees read them, and the columns in ``also``.

    Vectors keep only what isn't 0, a fraction of the indicators.
    """
    names = [f"_{i}" for i in range(len(encoding.feature_names))]
    columns = [c.alias(name) for c, name in zip(encoding.feature_columns(), names, strict=True)]
    wide = rows.select(*also, F.col(LABEL).cast("double").alias("label"), *columns)
    return VectorAssembler(inputCols=names, outputCol="features").transform(wide).select(*also, "label", "features")


def _fit_tree(points: DataFrame, encoding: Encoding, counts: dict[int, int], seed: int = SEED) -> FittedModel:
    """The tree of these points, of which ``counts`` has the number per label."""
    if len(counts) < 2:
        raise ValueError("a no-show model needs both classes among its training rows")
    weights = [sum(counts.values()) / (2.0 * counts[label]) for label in (0, 1)]
    weighted = points.select("features", "label", F.when(F.col("label") == 1, weights[1]).otherwise(weights[0]).alias("weight"))
    dt = DecisionTreeRegressor(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        impurity="variance",
        maxDepth=TREE_MAX_DEPTH,
        minInstancesPerNode=TREE_MIN_LEAF_ROWS,
        maxBins=TREE_MAX_BINS,
        seed=seed,
    )
    return FittedModel(encoding, dt.fit(weighted))


def fit_tree_model(rows: DataFrame, seed: int = SEED) -> FittedModel:
    """Fit encoding, balanced weights and the weighted Gini tree on ``rows``.

    On a label of 0 and 1 the variance is half the Gini impurity, so a regression
    tree makes the same splits.  A classification tree would merge leaves that
    predict the same class, and lose their different shares of no-shows.
    """
    encoding, counts = fit_encoding(rows), class_counts(rows)
    points = tree_points(rows.repartition(_fit_tasks(rows, sum(counts.values())), "appointment_id"), encoding).persist()
    try:
        return _fit_tree(points, encoding, counts, seed)
    finally:
        points.unpersist()


COEFFICIENT_SCHEMA = StructType([StructField("feature", StringType(), False), StructField("coefficient", DoubleType())])


def coefficients(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    """One row per feature, in feature order: its coefficient in the log-odds."""
    values = fitted.model.coefficients
    return spark.createDataFrame(list(zip(fitted.encoding.feature_names, values, strict=True)), COEFFICIENT_SCHEMA)


def top_coefficients(coefs: DataFrame, k: int | None = 10) -> DataFrame:
    """Largest coefficients by magnitude with display names; all when ``k`` is None."""
    name = F.col("feature")
    for column, label in INPUT_LABELS.items():
        level = F.substr(F.col("feature"), F.lit(len(column) + 2))
        for short, long in LEVEL_LABELS.items() if column == "gender" else ():
            level = F.when(level == short, long).otherwise(level)
        name = F.when(F.col("feature") == column, label).when(
            F.startswith("feature", F.lit(f"{column}_")), F.concat(F.lit(f"{label}: "), level)
        ).otherwise(name)
    out = coefs.select(
        "feature",
        "coefficient",
        name.alias("display_name"),
        F.abs("coefficient").alias("abs_coef"),
    ).orderBy(F.col("abs_coef").desc(), "feature")
    return out if k is None else out.limit(k)


def linear_probability(fitted: FittedModel) -> Column:
    """Logistic probability as a column expression; null when a numeric input is null."""
    encoding = fitted.encoding
    weights = dict(zip(encoding.feature_names, fitted.model.coefficients, strict=True))
    eta = F.lit(fitted.model.intercept)
    for c in NUMERIC_FEATURES:
        eta = eta + F.lit(weights[c]) * (F.col(c).cast("double") - F.lit(encoding.means[c])) / F.lit(encoding.sds[c])
    for c in CATEGORICAL_FEATURES:  # one lookup per column keeps the generated code small
        levels = [F.lit(value) for level in encoding.levels[c] for value in (level, weights[f"{c}_{level}"])]
        if levels:
            eta = eta + F.coalesce(F.try_element_at(F.create_map(*levels), F.col(c)), F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def score_appointments(rows: DataFrame, fitted: FittedModel) -> DataFrame:
    """``appointment_id, status, no_show, probability, prediction`` for every model row."""
    scored = fitted.transform(rows)
    return scored.select(
        "appointment_id",
        "status",
        LABEL,
        "probability",
        F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"),
    )


def score_records(records: DataFrame, fitted: FittedModel) -> DataFrame:
    """Score unlabeled records holding the eight features; null numerics give null outputs."""
    p = linear_probability(fitted)
    return records.select("appointment_id", p.alias("probability")).select(
        "appointment_id",
        "probability",
        (F.lit(1.0) - F.col("probability")).alias("show_probability"),
        risk_tier(F.col("probability")).alias("risk_tier"),
    )


def tree_scores(rows: DataFrame, fitted: FittedModel) -> DataFrame:
    """``appointment_id, no_show, probability`` from the tree's leaf shares."""
    return fitted.transform(rows).select("appointment_id", LABEL, "probability")


def held_out_probability(fitted: Sequence[FittedModel], part: str = "fold") -> Column:
    """The logistic probability by the model at the place that the int column ``part`` names."""
    chance = F.lit(None).cast("double")
    for place, model in enumerate(fitted):
        chance = F.when(F.col(part) == place, linear_probability(model)).otherwise(chance)
    return chance


def _fold_trainings(folded: DataFrame, k: int) -> list[TrainingPart]:
    """For each fold the other ones as training rows, and at the end all rows."""
    return training_parts(folded, "fold", [*([i for i in range(k) if i != f] for f in range(k)), range(k)])


def _fit_and_judge(folded: DataFrame, trainings: Sequence[TrainingPart], k: int) -> tuple[list[FittedModel], list[FittedModel], list[tuple]]:
    """The logistic models and the trees of all training parts, and ``(model, fold, auc)`` of the first ``k`` on their held-out folds.

    Scaling doesn't change how a tree can split, so all trees read the same vectors, which are made once.
    """
    levels = trainings[0].encoding.levels
    unscaled = Encoding(dict.fromkeys(NUMERIC_FEATURES, 0.0), dict.fromkeys(NUMERIC_FEATURES, 1.0), levels)
    points = tree_points(folded, unscaled, ("fold",)).persist()
    room = ROWS_HELD_PER_CORE * folded.sparkSession.sparkContext.defaultParallelism
    at_once = min(CV_PARALLELISM, max(1, room // sum(trainings[-1].counts.values())))

    def fit_tree(t: TrainingPart) -> FittedModel:
        return _fit_tree(points.where(F.col("fold").isin(*t.parts)), unscaled, t.counts)

    try:
        with ThreadPoolExecutor(max_workers=at_once) as pool:
            together = pool.submit(fit_logistic_models, folded, "fold", trainings)
            trees = list(pool.map(fit_tree, trainings))
            logistic = together.result()
        return logistic, trees, _held_out_auc(folded, points, logistic[:k], trees[:k])
    finally:
        points.unpersist()


def _held_out_auc(folded: DataFrame, points: DataFrame, logistic: Sequence[FittedModel], trees: Sequence[FittedModel]) -> list[tuple]:
    """``(model, fold, auc)`` of both models on every fold that they were not trained on, from one ranking of all scores."""
    scored = folded.select(F.lit("logistic").alias("model"), "fold", LABEL, held_out_probability(logistic).alias("probability"))
    for fold, tree in enumerate(trees):
        own = tree.model.transform(points.where(F.col("fold") == fold))
        scored = scored.union(own.select(F.lit("tree"), "fold", F.col("label").cast("int"), "prediction"))
    ranked = {(r["model"], r["fold"]): r["auc"] for r in ranking_metrics(scored, "probability", LABEL, by=("model", "fold")).collect()}
    return [(name, fold, ranked.get((name, fold))) for fold in range(len(trees)) for name in ("logistic", "tree")]


def _dealt_folds(rows: DataFrame, k: int, seed: int) -> DataFrame:
    """The rows with their folds, dealt evenly: their numbering leaves them in a few large partitions."""
    return stratified_folds(rows, k, seed).repartition(_fit_tasks(rows, rows.count()), "appointment_id").persist()


CV_SCHEMA = StructType(
    [StructField("model", StringType(), False), StructField("fold", IntegerType(), False),
     StructField("auc", DoubleType())]
)


def cross_validated_auc(rows: DataFrame, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Held-out ROC AUC per (model, fold); all preprocessing is refitted on each training part."""
    folded = _dealt_folds(rows, k, seed)
    try:
        *_, found = _fit_and_judge(folded, _fold_trainings(folded, k)[:k], k)
    finally:
        folded.unpersist()
    return rows.sparkSession.createDataFrame(found, CV_SCHEMA)


@dataclass
class CalibratedModel:
    """A no-show model of resolved visits whose scores are turned into true probabilities."""

    model: FittedModel
    calibration: IsotonicRegressionModel
    held_out: DataFrame

    def probability(self, scored: DataFrame) -> DataFrame:
        """``scored`` with the calibrated ``probability`` of its ``score`` and the ``risk_tier``."""
        out = self.calibration.setFeaturesCol("score").setPredictionCol("probability").transform(scored)
        return out.withColumn("risk_tier", risk_tier(F.col("probability")))


def calibrate(rows: DataFrame, k: int = FOLDS, seed: int = SEED) -> CalibratedModel:
    """Fit the logistic model on resolved visits and learn from held-out scores what they mean.

    ``held_out`` gives each row of ``rows`` the ``score`` of a model that was fitted without its
    fold.  The calibration is the never falling function of the score that comes closest
    to the outcomes; rows with the same probability have that share of no-shows.  It pools
    neighbouring scores within ranges first and then across them.  The pools that are left
    have rising shares of whole numbers, so of ``n`` rows there are fewer than ``2 n^(2/3)``.
    """
    folded = _dealt_folds(rows, k, seed)
    try:
        *held_out, model = fit_logistic_models(folded, "fold", _fold_trainings(folded, k))
        scores = materialize(folded.select("appointment_id", LABEL, held_out_probability(held_out).alias("score")))
    finally:
        folded.unpersist()
    shares = scores.groupBy("score").agg(F.avg(F.col(LABEL)).alias("share"), F.count("*").cast("double").alias("rows"))
    calibration = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows").fit(shares)
    return CalibratedModel(model, calibration, scores)


VALIDATION_SCHEMA = "test_year int, n_train long, n_test long, no_show_rate double, auc double, average_precision double"


def temporal_validation(rows: DataFrame) -> DataFrame:
    """How well a model of all earlier years ranks the visits of each year, in the order of years.

    ``rows`` are model rows of resolved visits with their ``year``; they are read
    several times, so they should be stored.  Years without both outcomes, or without
    both in the years before, are left out.
    """
    counts = {(r["year"], r[LABEL]): r["count"] for r in rows.groupBy("year", LABEL).count().collect()}
    years = sorted({year for year, _ in counts})

    def both(chosen: Iterable[int]) -> bool:
        return all(any((year, label) in counts for year in chosen) for label in (0, 1))

    tested = [year for year in years if both([year]) and both([y for y in years if y < year])]
    if not tested:
        return rows.sparkSession.createDataFrame([], VALIDATION_SCHEMA)
    trainings = training_parts(rows, "year", [[y for y in years if y < year] for year in tested])
    place = F.array_position(F.array(*map(F.lit, tested)), F.col("year")) - 1
    scored = rows.withColumn("place", place.cast("int")).where("place >= 0")
    scored = scored.withColumn("probability", held_out_probability(fit_logistic_models(rows, "year", trainings), "place"))
    ranked = {r["place"]: r for r in ranking_metrics(scored, "probability", LABEL, by=("place",)).collect()}
    found = []
    for at, (year, training) in enumerate(zip(tested, trainings, strict=True)):
        n_test, quality = sum(counts[year, label] for label in (0, 1)), ranked[at]
        found.append((year, sum(training.counts.values()), n_test, counts[year, 1] / n_test, quality["auc"], quality["average_precision"]))
    return rows.sparkSession.createDataFrame(found, VALIDATION_SCHEMA).orderBy("test_year")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Four rows ``(label, prediction, n)``, zero cells included."""
    spark = scored.sparkSession
    grid = spark.createDataFrame(
        [(a, b) for a in (0, 1) for b in (0, 1)],
        StructType([StructField("label", IntegerType(), False), StructField("prediction", IntegerType(), False)]),
    )
    counts = scored.groupBy(F.col(LABEL).alias("label"), "prediction").agg(F.count(F.lit(1)).alias("n"))
    return F.broadcast(grid).join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    ).orderBy("label", "prediction")


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy and macro/weighted averages."""

    def cell(a: int, b: int) -> Column:
        return F.sum(F.when((F.col("label") == a) & (F.col("prediction") == b), F.col("n")).otherwise(0))

    m = confusion.agg(
        cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp")
    )

    def safe(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(0.0)

    def f1(p: Column, r: Column) -> Column:
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(0.0)

    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    total = tn + fp + fn + tp
    s0, s1 = tn + fp, fn + tp
    p0, r0 = safe(tn, tn + fn), safe(tn, s0)
    p1, r1 = safe(tp, tp + fp), safe(tp, s1)
    m = m.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"), s0.alias("s0"), s1.alias("s1"),
        total.alias("total"), safe(tn + tp, total).alias("acc"),
    )
    m = m.withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn("f1", f1(F.col("p1"), F.col("r1")))

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            s.cast("long").alias("support"),
        )

    def weighted(a: str, b: str) -> Column:
        return safe(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("total"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("total")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("total")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), F.col("total")),
    )
    return m.select(F.explode(rows).alias("r")).select("r.*")


@dataclass
class TrainingResult:
    """Everything the training job produces."""

    metrics: DataFrame
    logistic: FittedModel
    tree: FittedModel
    scores: DataFrame
    tree_scores: DataFrame
    folds: DataFrame
    coefficients: DataFrame
    confusion: DataFrame
    report: DataFrame


METRICS_SCHEMA = StructType(
    [StructField(n, DoubleType()) for n in
     ("lr_cv_auc_mean", "lr_cv_auc_std", "lr_auc", "lr_ap", "dt_cv_auc_mean", "dt_cv_auc_std", "dt_auc")]
)


def train_and_evaluate(rows: DataFrame, k: int = FOLDS, seed: int = SEED) -> TrainingResult:
    """Cross-validate both models, refit them on all rows and evaluate on those rows.

    ``rows`` should be persisted (or a stored table): they are read several times.
    """
    spark = rows.sparkSession
    folded = _dealt_folds(rows, k, seed)
    try:
        (*_, logistic), (*_, tree), cv_rows = _fit_and_judge(folded, _fold_trainings(folded, k), k)
    finally:
        folded.unpersist()
    cv = spark.createDataFrame(cv_rows, CV_SCHEMA)

    def mean_std(model: str) -> tuple[float, float]:
        vals = [r[2] for r in cv_rows if r[0] == model]
        mu = sum(vals) / len(vals)
        return mu, math.sqrt(sum((v - mu) ** 2 for v in vals) / len(vals))

    scores = score_appointments(rows, logistic)
    lr_metrics = ranking_metrics(scores, "probability", LABEL).first()
    t_scores = materialize(tree_scores(rows, tree))  # ranked here and written by the caller
    dt_metrics = ranking_metrics(t_scores, "probability", LABEL).first()
    lr_mu, lr_sd = mean_std("logistic")
    dt_mu, dt_sd = mean_std("tree")
    metrics = spark.createDataFrame(
        [(lr_mu, lr_sd, lr_metrics["auc"], lr_metrics["average_precision"], dt_mu, dt_sd, dt_metrics["auc"])],
        METRICS_SCHEMA,
    )
    confusion = confusion_matrix(scores)
    return TrainingResult(
        metrics=metrics,
        logistic=logistic,
        tree=tree,
        scores=scores,
        tree_scores=t_scores,
        folds=cv,
        coefficients=coefficients(spark, logistic),
        confusion=confusion,
        report=classification_report(confusion),
    )
