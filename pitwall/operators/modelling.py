"""Podium classification, pit-duration regression, their evaluation, and PCA.

Feature rows are joins of the cleaned tables; encoding, fitting and scoring
are MLlib pipelines; splits and metrics are exact DataFrame aggregations.
Ordered computations (splits, ROC points) rank rows through ordered buckets
(:mod:`pitwall.operators.ordering`) so no step funnels a whole table through
one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, PCA, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ordering import hash_bucket, ordered_totals, unit_bucket

PODIUM_NUMERIC = ["GridPosition", "QualiPosition", "Q1", "Q2", "Q3", "AirTemp", "Rainfall", "TrackTemp"]
PODIUM_CATEGORICAL = ["TeamName"]
PIT_NUMERIC = ["LapIn", "PositionIn", "TyreLifeIn", "AirTemp", "Rainfall", "TrackTemp"]
PIT_CATEGORICAL = ["TeamName", "CompoundIn", "CompoundOut"]

PODIUM_KEYS = ["season", "round", "DriverId"]
PIT_KEYS = ["season", "round", "Driver", "LapIn"]

# Forest settings.  Trees are grown deep (close to fully grown trees) with
# fine split candidates; both are parameters of the fitting functions.
PODIUM_TREES = 200
PIT_TREES = 100
SEED = 42
MAX_DEPTH = 12
MAX_BINS = 64
TRAINING_ROWS_A_TASK = 50_000
# Split statistics that a task of the regressor's fit holds at once.  Each node looks at every feature, so this never changes a tree.
PIT_STATISTICS_MB = 256

SPLIT_BUCKET_BITS = 10
SCORE_BUCKETS = 1024


# Feature rows ---------------------------------------------------------------

def start_weather(weather: DataFrame) -> DataFrame:
    """Per race, the earliest non-null AirTemp, Rainfall and TrackTemp (each on its own)."""
    def first_seen(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("Time"))).alias(c)

    return (weather.groupBy("season", "round")
            .agg(F.first("event").alias("event"), first_seen("AirTemp"), first_seen("Rainfall"),
                 first_seen("TrackTemp")))


def best_qualifying(qualifying: DataFrame) -> DataFrame:
    """Each driver's best qualifying position per race weekend."""
    return (qualifying.groupBy("season", "round", "FullName")
            .agg(F.first("event").alias("event"), F.min("Position").alias("QualiPosition"))
            .select("season", "round", "event", "FullName", "QualiPosition"))


def podium_features(results: DataFrame, qualifying: DataFrame, weather: DataFrame) -> DataFrame:
    """Grid, qualifying and start weather per result, with the podium label; no imputation."""
    q = qualifying.select("season", "round", "FullName", "Q1", "Q2", "Q3")
    best = best_qualifying(qualifying).drop("event")
    sw = start_weather(weather).drop("event")
    label = F.coalesce((F.col("Position") <= 3).cast("int"), F.lit(0)).alias("is_podium")
    rows = (results.select("season", "round", "DriverId", "FullName", "GridPosition", "TeamName", label)
            .join(q, ["season", "round", "FullName"], "left")
            .join(best, ["season", "round", "FullName"], "left")
            .join(sw, ["season", "round"], "left"))
    return (rows.dropna(subset=["GridPosition", "QualiPosition", "TeamName", "Q1", "Q2", "Q3", "AirTemp",
                                "Rainfall", "TrackTemp"])
            .select("season", "round", "DriverId", "FullName", "GridPosition", "QualiPosition", "TeamName",
                    "Q1", "Q2", "Q3", "AirTemp", "Rainfall", "TrackTemp", "is_podium"))


def pit_features(pitstops: DataFrame, weather: DataFrame) -> DataFrame:
    """Stop context and start weather with the pit-lane duration target."""
    sw = start_weather(weather).drop("event")
    rows = (pitstops.dropna(subset=["PitInTime", "PitOutTime", "TeamName", "CompoundIn", "CompoundOut",
                                    "PositionIn", "TyreLifeIn"])
            .join(sw, ["season", "round"], "left")
            .withColumn("pit_duration", F.col("PitOutTime") - F.col("PitInTime"))
            .where(F.col("pit_duration") > 0)
            .dropna(subset=["AirTemp", "Rainfall", "TrackTemp", "LapIn"]))
    return rows.select("season", "round", "Driver", "LapIn", "TeamName", "CompoundIn", "CompoundOut",
                       "PositionIn", "TyreLifeIn", "AirTemp", "Rainfall", "TrackTemp", "pit_duration")


# Splits and weights -----------------------------------------------------------

def split_quotas(sizes: dict, test_fraction: float) -> dict:
    """Test rows per stratum: ``ceil(f x N)`` in total, ``floor(f x n)`` or one more per stratum.

    The extra rows go to the strata with the largest remainders, ties to the
    smaller stratum value.  Integer arithmetic on the exact fraction keeps
    the counts exact.
    """
    frac = Fraction(str(test_fraction))
    p, q = frac.numerator, frac.denominator
    total = sum(sizes.values())
    target = (total * p + q - 1) // q
    base = {k: (n * p) // q for k, n in sizes.items()}
    extra = target - sum(base.values())
    by_remainder = sorted(sizes, key=lambda k: (-((sizes[k] * p) % q), k))
    return {k: base[k] + (1 if i < extra else 0) for i, k in enumerate(by_remainder)}


def exact_split(df: DataFrame, keys: list[str], test_fraction: float, seed: int = SEED,
                strata: str | None = None, bucket_bits: int = SPLIT_BUCKET_BITS) -> DataFrame:
    """Seeded train/test flag with an exact test count.

    Rows are ordered by a seeded hash of their key, so the choice does not
    depend on row order or partitioning; the first ``quota`` rows of each
    stratum in that order are test rows (see :func:`split_quotas`).  Ranks
    come from ordered hash buckets, never from one global window.  The
    per-stratum sizes are one row per class, read to the Spark driver to set the
    quotas.
    """
    strat_col = F.col(strata) if strata else F.lit(0)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    framed = df.withColumn("_stratum", strat_col).withColumn("_h", h)
    sizes = {r[0]: r[1] for r in framed.groupBy("_stratum").count().collect()}
    quotas = split_quotas(sizes, test_fraction)
    ranked_rows = ordered_totals(framed, hash_bucket(F.col("_h"), bucket_bits), ["_stratum"],
                                 [F.col("_h"), *[F.col(k) for k in keys]], rank_col="_rank")
    quota = F.lit(0)
    for k, n in quotas.items():
        quota = F.when(F.col("_stratum") == F.lit(k), F.lit(n)).otherwise(quota)
    return (ranked_rows.withColumn("is_test", F.col("_rank") <= quota)
            .drop("_stratum", "_h", "_rank"))


def stratified_holdout(features: DataFrame, test_fraction: float = 0.3, seed: int = SEED) -> DataFrame:
    """70/30 split of podium feature rows keeping the podium share in both parts."""
    return exact_split(features, PODIUM_KEYS, test_fraction, seed, strata="is_podium")


def random_holdout(features: DataFrame, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """80/20 split of pit feature rows."""
    return exact_split(features, PIT_KEYS, test_fraction, seed)


def balanced_class_weights(split: DataFrame, label: str = "is_podium") -> DataFrame:
    """``n / (classes x n_class)`` over the training rows, one row per class."""
    counts = (split.where(~F.col("is_test")).groupBy(label)
              .agg(F.count(F.lit(1)).alias("train_rows")))
    every = Window.partitionBy()
    return counts.select(label, "train_rows",
                         (F.sum("train_rows").over(every)
                          / (F.count(F.lit(1)).over(every) * F.col("train_rows"))).alias("weight"))


# Encoding and forests -------------------------------------------------------

def _encoder_stages(numeric: list[str], categorical: list[str]) -> list:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", stringOrderType="alphabetAsc")
                for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                            outputCols=[f"{c}__vec" for c in categorical], dropLast=False)
    assembler = VectorAssembler(inputCols=numeric + [f"{c}__vec" for c in categorical], outputCol="features")
    return [*indexers, encoder, assembler]


def feature_names(encoder_model: PipelineModel, numeric: list[str], categorical: list[str]) -> list[str]:
    """Readable names of the assembled vector: numeric names, then ``<column>_<value>``."""
    labels = {s.getOutputCol(): s.labelsArray[0] for s in encoder_model.stages if hasattr(s, "labelsArray")}
    names = list(numeric)
    for c in categorical:
        names += [f"{c}_{v}" for v in labels[f"{c}__idx"]]
    return names


def _numeric_rainfall(df: DataFrame) -> DataFrame:
    return df.withColumn("Rainfall", F.col("Rainfall").cast("double"))


def training_tasks(rows: int, least: int) -> int:
    """Tasks for a seeded fit: a function of the row count alone, so fits repeat, and a task's share stays bounded."""
    return max(least, -(-rows // TRAINING_ROWS_A_TASK))


def deterministic_order(df: DataFrame, keys: list[str], partitions: int) -> DataFrame:
    """Fix partition membership and row order so seeded fits repeat exactly."""
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def fit_encoder(features: DataFrame, numeric: list[str], categorical: list[str]) -> PipelineModel:
    """Indicator encoding fitted on every feature row (before any split)."""
    return Pipeline(stages=_encoder_stages(numeric, categorical)).fit(_numeric_rainfall(features))


def fit_podium_classifier(split: DataFrame, weights: DataFrame, partitions: int = 8,
                          num_trees: int = PODIUM_TREES, seed: int = SEED, max_depth: int = MAX_DEPTH,
                          max_bins: int = MAX_BINS):
    """Encode, then fit a class-weighted random forest on the training rows, in ``partitions`` tasks or more."""
    encoder = fit_encoder(split, PODIUM_NUMERIC, PODIUM_CATEGORICAL)
    encoded = encoder.transform(_numeric_rainfall(split))
    train = (encoded.where(~F.col("is_test"))
             .join(F.broadcast(weights.select("is_podium", "weight")), "is_podium", "inner"))
    train = deterministic_order(train, PODIUM_KEYS, training_tasks(split.count(), partitions))
    forest = RandomForestClassifier(labelCol="is_podium", featuresCol="features", weightCol="weight",
                                    numTrees=num_trees, seed=seed, maxDepth=max_depth, maxBins=max_bins,
                                    featureSubsetStrategy="sqrt", impurity="gini", maxMemoryInMB=1024,
                                    cacheNodeIds=True)
    return encoder, forest.fit(train)


def score_podium(encoder: PipelineModel, forest, split: DataFrame) -> DataFrame:
    """Podium probability and 0/1 prediction for every test row."""
    test = encoder.transform(_numeric_rainfall(split.where(F.col("is_test"))))
    prob = vector_to_array(F.col("probability"))[1]
    return (forest.transform(test)
            .select("season", "round", "DriverId", "is_podium", prob.alias("podium_probability"))
            .withColumn("predicted", (F.col("podium_probability") > 0.5).cast("int")))


def fit_pit_regressor(split: DataFrame, partitions: int = 8, num_trees: int = PIT_TREES, seed: int = SEED,
                      max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS):
    """Encode, then fit a random forest considering every feature at each split, in ``partitions`` tasks or more."""
    encoder = fit_encoder(split, PIT_NUMERIC, PIT_CATEGORICAL)
    train = encoder.transform(_numeric_rainfall(split.where(~F.col("is_test"))))
    train = deterministic_order(train, PIT_KEYS, training_tasks(split.count(), partitions))
    forest = RandomForestRegressor(labelCol="pit_duration", featuresCol="features", numTrees=num_trees,
                                   seed=seed, maxDepth=max_depth, maxBins=max_bins,
                                   featureSubsetStrategy="all", maxMemoryInMB=PIT_STATISTICS_MB, cacheNodeIds=True)
    return encoder, forest.fit(train)


def score_pit(encoder: PipelineModel, forest, split: DataFrame) -> DataFrame:
    """Actual and predicted pit duration for every test row."""
    test = encoder.transform(_numeric_rainfall(split.where(F.col("is_test"))))
    return (forest.transform(test)
            .select("season", "round", "Driver", "LapIn", F.col("pit_duration").alias("actual"),
                    F.col("prediction").alias("predicted")))


def feature_importances(model_name: str, forest, names: list[str], k: int = 12) -> list[tuple]:
    """The ``k`` largest impurity importances as (model, rank, feature, importance) tuples.

    The importance vector has one entry per model feature (metadata of the
    fitted model, not data), so it is ranked here and turned into rows.
    """
    values = forest.featureImportances.toArray().tolist()
    pairs = sorted(zip(names, values), key=lambda nv: (-nv[1], nv[0]))[:k]
    return [(model_name, i + 1, n, float(v)) for i, (n, v) in enumerate(pairs)]


# Evaluation -------------------------------------------------------------------

def classification_report(scored: DataFrame, label: str = "is_podium", prediction: str = "predicted",
                          score: str = "podium_probability") -> DataFrame:
    """Per-class precision, recall, F-score, support; accuracy, macro and weighted means, ROC AUC."""
    y, p = F.col(label), F.col(prediction)
    c = scored.agg(*[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)])

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    rows = []
    per_class = {}
    for k in (0, 1):
        tp = F.col(f"c{k}{k}")
        predicted_k = F.col(f"c0{k}") + F.col(f"c1{k}")
        actual_k = F.col(f"c{k}0") + F.col(f"c{k}1")
        prec, rec = ratio(tp, predicted_k), ratio(tp, actual_k)
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        per_class[k] = (prec, rec, f1, actual_k)
        rows += [(str(k), "precision", prec), (str(k), "recall", rec), (str(k), "fscore", f1),
                 (str(k), "support", actual_k.cast("double"))]
    n = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    for i, metric in enumerate(("precision", "recall", "fscore")):
        rows.append(("macro avg", metric, (per_class[0][i] + per_class[1][i]) / 2))
        weighted = ratio(per_class[0][i] * per_class[0][3] + per_class[1][i] * per_class[1][3], n)
        rows.append(("weighted avg", metric, weighted))
    rows += [("macro avg", "support", n.cast("double")), ("weighted avg", "support", n.cast("double")),
             ("overall", "accuracy", ratio(F.col("c00") + F.col("c11"), n))]
    cells = F.array(*[F.struct(F.lit(lbl).alias("label"), F.lit(m).alias("metric"),
                               v.cast("double").alias("value")) for lbl, m, v in rows])
    report = c.select(F.explode(cells).alias("_r")).select("_r.*")
    return report.unionByName(roc_auc(scored, label, score))


def _score_groups(scored: DataFrame, label: str, score: str) -> DataFrame:
    return (scored.groupBy(F.col(score).alias("threshold"))
            .agg(F.count_if(F.col(label) == 1).cast("long").alias("pos"),
                 F.count_if(F.col(label) == 0).cast("long").alias("neg")))


def roc_auc(scored: DataFrame, label: str = "is_podium", score: str = "podium_probability",
            buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Area under the ROC curve as a rank statistic; ties count half; null if a class is absent."""
    groups = _score_groups(scored, label, score)
    cum = ordered_totals(groups, unit_bucket(F.col("threshold"), buckets), [], [F.asc("threshold")],
                         sums=["neg"])
    area = cum.agg(F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") * 0.5)).alias("_u"),
                   F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return area.select(F.lit("overall").alias("label"), F.lit("roc_auc").alias("metric"),
                       F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                              F.col("_u") / (F.col("_p") * F.col("_n"))).alias("value"))


def roc_curve(scored: DataFrame, label: str = "is_podium", score: str = "podium_probability",
              buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One ROC point per distinct score plus the origin, in descending threshold order."""
    groups = _score_groups(scored, label, score)
    cum = ordered_totals(groups, F.lit(buckets - 1) - unit_bucket(F.col("threshold"), buckets), [],
                         [F.desc("threshold")], sums=["pos", "neg"])
    totals = groups.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N")).withColumn("_one", F.lit(1))
    points = (cum.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one", "inner")
              .select((F.col("rank") + 1).cast("int").alias("rank"), "threshold",
                      F.when(F.col("_N") > 0, F.col("cum_neg") / F.col("_N")).alias("fpr"),
                      F.when(F.col("_P") > 0, F.col("cum_pos") / F.col("_P")).alias("tpr")))
    origin = scored.sparkSession.createDataFrame([(1, None, 0.0, 0.0)],
                                                 "rank int, threshold double, fpr double, tpr double")
    return origin.unionByName(points)


def regression_metrics(scored: DataFrame) -> DataFrame:
    """Mean absolute error and R squared of (actual, predicted) rows."""
    err = F.col("actual") - F.col("predicted")
    one = scored.agg(F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("_sse"),
                     F.regr_syy(F.col("actual"), F.col("predicted")).alias("_sst"))
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    cells = F.array(F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
                    F.struct(F.lit("r2").alias("metric"), r2.alias("value")))
    return one.select(F.explode(cells).alias("_m")).select("_m.*")


# Projection -------------------------------------------------------------------

PCA_INPUTS = ["GridPosition", "Position", "Points"]


def pca_projection(rows: DataFrame, cols: list[str] = PCA_INPUTS, k: int = 2) -> DataFrame:
    """Projection of the centred (unscaled) columns on the top ``k`` principal axes.

    Nulls become 0.  Each axis is oriented so its largest-magnitude loading
    is positive; the 3 x k loading matrix is model metadata read on the
    driver, while centring and projection run on the executors.
    """
    filled = rows.fillna(0, subset=cols).select(
        "*", *[F.col(c).cast("double").alias(f"_x_{c}") for c in cols])
    assembler = VectorAssembler(inputCols=[f"_x_{c}" for c in cols], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_centred", withMean=True, withStd=False)
    pca = PCA(k=k, inputCol="_centred", outputCol="_pc")
    model = Pipeline(stages=[assembler, scaler, pca]).fit(filled)
    loadings = model.stages[-1].pc.toArray()
    signs = []
    for j in range(k):
        column = loadings[:, j]
        top = max(range(len(column)), key=lambda i: abs(column[i]))
        signs.append(-1.0 if column[top] < 0 else 1.0)
    projected = model.transform(filled).withColumn("_arr", vector_to_array("_pc"))
    return projected.select("season", "round", "DriverId", "FullName", "TeamName", "event",
                            *[(F.col("_arr")[j] * F.lit(signs[j])).alias(f"PC{j + 1}") for j in range(k)])
