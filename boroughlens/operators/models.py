"""MLlib models: the hourly crime-pressure forest and the 311 resolution-time
boosted trees.

Both are ``pyspark.ml`` pipelines, so fitting and scoring are distributed
Spark jobs.  Category inputs go through ``StringIndexer`` with
``handleInvalid="keep"`` so unseen values still score; NULL numeric inputs
are filled with means learned from training rows only.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boroughlens.operators.features import RISK_INPUTS

RISK_LABEL = "crime_pressure_score"
RISK_TREES, RISK_DEPTH, SEED = 80, 12, 42
RISK_NUMERIC = [c for c in RISK_INPUTS if c not in ("borough", "is_weekend")]
RESOLUTION_CATEGORIES = ["complaint_type", "agency", "borough"]
RESOLUTION_NUMERIC = ["created_month", "created_day_of_week"]
RESOLUTION_INPUTS = [*(f"_c_{c}" for c in RESOLUTION_CATEGORIES), *(f"_n_{c}" for c in RESOLUTION_NUMERIC)]
# How many rows of a category weigh as much as the overall mean.
CATEGORY_SMOOTHING = 10.0
# How many training rows a task holds while trees grow.
ROWS_PER_TASK = 32_768


def in_few_tasks(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` dealt by their key to tasks of about ``ROWS_PER_TASK`` rows.

    While trees grow, each task sends sums for every node that its rows reach:
    a table of many small files would send them once for each handful of files.
    A row's task and place follow from its key, so the random draws of a fit do
    not depend on how the table is stored.
    """
    tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    return rows.repartition(max(1, tasks), *key).sortWithinPartitions(*key)


def _risk_frame(df: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in RISK_NUMERIC]
    return df.select(
        "*",
        *[c.alias(f"_x_{n}") for c, n in zip(cols, RISK_NUMERIC)],
        F.col("is_weekend").cast("double").alias("_x_is_weekend"),
        F.coalesce(F.col("borough"), F.lit("")).alias("_x_borough"),
    )


def _fill_stage(train: DataFrame, numeric: list[str], filled: list[str]) -> SQLTransformer:
    """Fill NULL inputs with their mean over the training rows (0 when a column
    has no values there).  The means are fixed into the fitted pipeline, so
    scoring fills exactly as training did."""
    means = train.agg(*[F.avg(c).alias(c) for c in numeric]).first()
    cols = ", ".join(
        f"coalesce({c}, CAST({float(means[c]) if means[c] is not None else 0.0!r} AS DOUBLE)) AS {o}"
        for c, o in zip(numeric, filled)
    )
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def risk_pipeline(train: DataFrame) -> Pipeline:
    numeric = [f"_x_{n}" for n in RISK_NUMERIC]
    imputed = [f"_i_{n}" for n in RISK_NUMERIC]
    return Pipeline(stages=[
        StringIndexer(inputCol="_x_borough", outputCol="_borough_idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
        _fill_stage(train, numeric, imputed),
        VectorAssembler(inputCols=["_borough_idx", *imputed, "_x_is_weekend"], outputCol="_features", handleInvalid="keep"),
        RandomForestRegressor(
            featuresCol="_features", labelCol=RISK_LABEL, predictionCol="prediction",
            numTrees=RISK_TREES, maxDepth=RISK_DEPTH, seed=SEED,
            # A categorical input needs a bin for each of its values.
            maxBins=max(32, train.select("_x_borough").distinct().count() + 2),
        ),
    ])


# Order of the assembled risk-model inputs, as feature names.
RISK_VECTOR_NAMES = ["borough", *RISK_NUMERIC, "is_weekend"]


def train_risk_model(split: DataFrame) -> PipelineModel:
    """Fit the forest on rows with ``is_eval`` false."""
    train = _risk_frame(split.where(~F.col("is_eval"))).withColumn(RISK_LABEL, F.col(RISK_LABEL).cast("double"))
    return risk_pipeline(train).fit(train)


def score_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(_risk_frame(rows))


def risk_model_report(model: PipelineModel, split: DataFrame) -> DataFrame:
    """One row: training and evaluation counts, model RMSE and a mean-label baseline RMSE."""
    c = split.agg(
        F.count_if(~F.col("is_eval")).alias("train_rows"), F.count_if(F.col("is_eval")).alias("eval_rows"),
        F.avg(F.when(~F.col("is_eval"), F.col(RISK_LABEL))).alias("mean"),
    ).first()
    scored = score_risk(model, split.where(F.col("is_eval")))
    label = F.col(RISK_LABEL).cast("double")
    e = scored.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - label, 2))).alias("eval_rmse"),
        F.sqrt(F.avg(F.pow(F.lit(c["mean"]).cast("double") - label, 2))).alias("baseline_rmse"),
    ).first()
    return split.sparkSession.createDataFrame(
        [(int(c["train_rows"]), int(c["eval_rows"]), e["eval_rmse"], e["baseline_rmse"])],
        "train_rows bigint, eval_rows bigint, eval_rmse double, baseline_rmse double",
    )


def predict_latest_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score every borough and hour of the latest feature date."""
    latest = features.agg(F.max("feature_date")).scalar()
    rows = features.where(F.col("feature_date") == latest)
    scored = score_risk(model, rows)
    return scored.select(
        "feature_date", "borough", "hour", *[c for c in RISK_INPUTS if c not in ("borough", "hour")],
        F.col("prediction").alias("predicted_crime_pressure_score"),
    )


def risk_prediction_intervals(model: PipelineModel, features: DataFrame, level: float = 0.9) -> DataFrame:
    """How far the forest's trees agree on each borough and hour of the latest feature date.

    Every tree scores every row by itself.  ``lower_score`` and ``upper_score``
    hold the middle ``level`` of the trees' predictions, interpolated between
    neighbouring ones.
    """
    if not 0 <= level <= 1:
        raise ValueError("level must lie between 0 and 1")
    rows = score_risk(model, features.where(F.col("feature_date") == features.agg(F.max("feature_date")).scalar()))
    forest = next(s for s in model.stages if isinstance(s, RandomForestRegressionModel))
    names = [f"_tree_{i}" for i in range(forest.getNumTrees)]
    for name, tree in zip(names, forest.trees):
        rows = tree.setFeaturesCol(forest.getFeaturesCol()).setPredictionCol(name).transform(rows)
    trees = rows.select("feature_date", "borough", "hour", "prediction", F.explode(F.array(*names)).alias("tree"))
    bounds = [F.percentile("tree", F.lit(share)) for share in ((1 - level) / 2, (1 + level) / 2)]
    return trees.groupBy("feature_date", "borough", "hour").agg(
        F.greatest(F.min("tree"), F.least(F.max("tree"), F.first("prediction"))).alias("predicted_crime_pressure_score"),
        F.count("tree").alias("tree_count"), F.stddev_pop("tree").alias("tree_stddev"),
        bounds[0].alias("lower_score"), bounds[1].alias("upper_score"),
        F.min("tree").alias("min_score"), F.max("tree").alias("max_score"),
    )


def _forest_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Internal nodes of the saved forest: one row per split with its gain and cover."""
    # The saved pipeline keeps each stage under "<position>_<uid>"; match the
    # forest whatever its position.
    forest_stage = f"{model_path}/stages/*_RandomForestRegressor_*/data"
    data = spark.read.parquet(forest_stage)
    return data.select("treeID", "nodeData.*").where(F.col("leftChild") >= 0)


def risk_feature_importance(spark: SparkSession, model_path: str) -> DataFrame:
    """Per input: split count (weight), total and mean gain, mean cover, ranked by gain."""
    nodes = _forest_nodes(spark, model_path)
    names = spark.createDataFrame(list(enumerate(RISK_VECTOR_NAMES)), "feature_index int, feature string")
    per = nodes.groupBy(F.col("split.featureIndex").alias("feature_index")).agg(
        F.count(F.lit(1)).alias("weight"),
        F.sum("gain").alias("total_gain"),
        F.avg("gain").alias("gain"),
        F.avg("rawCount").alias("cover"),
    )
    return F.broadcast(names).join(per, "feature_index", "left").select(
        "feature",
        F.coalesce("weight", F.lit(0)).cast("bigint").alias("weight"),
        F.coalesce("total_gain", F.lit(0.0)).alias("total_gain"),
        "gain", "cover",
    ).orderBy(F.col("gain").desc_nulls_last(), F.col("weight").desc(), "feature")


def top_features(importance: DataFrame, n: int = 5) -> DataFrame:
    return importance.orderBy(F.col("gain").desc_nulls_last(), F.col("weight").desc_nulls_last(), "feature").limit(n)


def _resolution_frame(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[F.coalesce(F.col(c), F.lit("")).alias(f"_c_{c}") for c in RESOLUTION_CATEGORIES],
        *[F.col(c).cast("double").alias(f"_n_{c}") for c in RESOLUTION_NUMERIC],
    )


def _alike(frame: DataFrame) -> DataFrame:
    """Rows with the same inputs as one row: how many they are, and their mean label.

    Trees that lessen the squared error split both tables alike, as what varies
    among rows with the same inputs stays together.  So their fit grows with the
    combinations of inputs, not with the requests.  Evaluation rows keep their
    own labels: the error on them says when to stop.
    """
    own = F.when(F.col("is_eval"), F.col("_label")).alias("_own")
    return frame.groupBy(*RESOLUTION_INPUTS, "is_eval", own).agg(F.count(F.lit(1)).cast("double").alias("_weight"), F.avg("_label").alias("_label")).drop("_own")


def train_resolution_model(split: DataFrame) -> PipelineModel:
    """Boosted trees with default settings; evaluation rows serve as the
    validation set, so only training rows shape the trees.

    A category enters as the mean resolution time of its training rows, drawn
    towards the overall mean where there are few of them; one that training has
    not seen enters as the overall mean.  So trees split thousands of categories
    with as many bins as any other number.
    """
    frame = _resolution_frame(split).withColumn("_label", F.col("resolution_hours").cast("double"))
    alike = _alike(frame).persist()
    try:
        indexers = Pipeline(stages=[
            StringIndexer(inputCol=f"_c_{c}", outputCol=f"_i_{c}", handleInvalid="keep", stringOrderType="alphabetAsc")
            for c in RESOLUTION_CATEGORIES
        ]).fit(alike.where(~F.col("is_eval")))
        means = TargetEncoder(
            inputCols=[f"_i_{c}" for c in RESOLUTION_CATEGORIES], outputCols=[f"_m_{c}" for c in RESOLUTION_CATEGORIES],
            labelCol="_label", targetType="continuous", smoothing=CATEGORY_SMOOTHING, handleInvalid="keep",
        ).fit(indexers.transform(frame.where(~F.col("is_eval"))))
        has_eval = not alike.where(F.col("is_eval")).isEmpty()
        gbt = GBTRegressor(featuresCol="_features", labelCol="_label", predictionCol="prediction", weightCol="_weight", seed=SEED)
        if has_eval:
            gbt.setValidationIndicatorCol("is_eval")
        # The encoder passes on that its inputs were categories; a new expression is a plain number.
        plain = ", ".join(f"_m_{c} + 0D AS _v_{c}" for c in RESOLUTION_CATEGORIES)
        stages = [
            *indexers.stages, means,
            SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"_v_{c}" for c in RESOLUTION_CATEGORIES] + [f"_n_{c}" for c in RESOLUTION_NUMERIC],
                outputCol="_features", handleInvalid="keep",
            ),
            gbt,
        ]
        fit_rows = alike if has_eval else alike.where(~F.col("is_eval"))
        return Pipeline(stages=stages).fit(in_few_tasks(fit_rows, *RESOLUTION_INPUTS, "is_eval", "_label"))
    finally:
        alike.unpersist()


def score_resolution(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(_resolution_frame(rows))


def resolution_model_report(model: PipelineModel, split: DataFrame) -> DataFrame:
    """One row: counts, model MAE on evaluation rows and a training-median baseline MAE."""
    counts = split.agg(F.count_if(~F.col("is_eval")).alias("t"), F.count_if(F.col("is_eval")).alias("e")).first()
    # Whole hours below a limit: the exact median needs a count for each hour only.
    median = split.where(~F.col("is_eval")).agg(F.median("resolution_hours").alias("m")).first()["m"]
    spark = split.sparkSession
    if counts["e"] == 0:
        return spark.createDataFrame(
            [(int(counts["t"]), 0, None, None)], "train_rows bigint, eval_rows bigint, eval_mae double, baseline_mae double"
        )
    scored = score_resolution(model, split.where(F.col("is_eval")))
    row = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("resolution_hours"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("resolution_hours"))).alias("base"),
    ).first()
    return spark.createDataFrame(
        [(int(counts["t"]), int(counts["e"]), row["mae"], row["base"])],
        "train_rows bigint, eval_rows bigint, eval_mae double, baseline_mae double",
    )


def resolution_backtest(features: DataFrame, folds: int = 5, days: int = 60) -> DataFrame:
    """How well resolution times could have been predicted in the past.

    Each of the ``folds`` windows of ``days`` days, back from the latest row, is
    predicted by a model that has seen earlier rows only.  One row per window:
    the rows before and in it, and the root mean squared error of the model and
    of always expecting the mean; both are NULL if there are no rows to learn
    from or to predict.
    """
    rows = features.persist()
    found = []
    try:
        last = rows.agg(F.max("complaint_created_date")).first()[0]
        for fold in range(folds if last else 0):
            end = last - dt.timedelta(days=days * fold)
            start = end - dt.timedelta(days=days - 1)
            created = F.col("complaint_created_date")
            past, window = rows.where(created < F.lit(start)), rows.where(created.between(start, end))
            known = past.agg(F.count(F.lit(1)).alias("n"), F.avg("resolution_hours").alias("mean")).first()
            size, errors = window.count(), (None, None)
            if known["n"] and size:
                scored = score_resolution(train_resolution_model(past.withColumn("is_eval", F.lit(False))), window)
                rmse = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col("resolution_hours"), 2)))
                errors = tuple(scored.agg(rmse(F.col("prediction")), rmse(F.lit(known["mean"]))).first())
            found.append((start, end, known["n"], size, *errors))
    finally:
        rows.unpersist()
    schema = "window_start date, window_end date, train_rows bigint, eval_rows bigint, eval_rmse double, baseline_rmse double"
    return features.sparkSession.createDataFrame(found, schema)


def predict_resolution(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = score_resolution(model, features)
    return scored.select(
        "unique_key", "complaint_created_date", "complaint_type", "agency", "borough",
        F.col("resolution_hours").alias("actual_resolution_hours"),
        F.col("prediction").alias("predicted_resolution_hours"),
    )


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
