"""A classifier of cardiovascular disease trained on the prepared exam fields.

Training and scoring are pyspark.ml stages, so both are distributed: the imputer's
medians are approximate quantiles, logistic regression runs L-BFGS over tree
aggregates, and scoring is a projection. The fits pass over the rows several times,
so the narrow numeric model frame is written once and every pass reads it instead of
preparing the raw columns again. Rows are split into training and held-out
sets by a hash of their id, so the split is stable across runs and partitionings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets
from cohortlens.functions import null_nan, to_status
from cohortlens.operators.measures import with_bmi
from cohortlens.operators.ranks import roc_areas
from cohortlens.plans.exam_views import prepared_exams
from cohortlens.session import materialize

FEATURES = ("age_years", "is_male", "height", "weight", "bmi", "ap_hi", "ap_lo",
            "cholesterol", "gluc", "smoke", "alco", "active")
HELD_OUT_BUCKETS = 5
ADULT_YEARS = (18, 119)


def model_frame(prepared: DataFrame) -> DataFrame:
    """Numeric features (NULL where unknown), the 0/1 label and the split of each row.

    Values outside the plausibility rules and ages outside the adult range are typing errors, so
    they count as unknown.
    """
    sound = prepared.withColumns({
        rule.column: F.when(F.col(rule.column).between(rule.low, rule.high), F.col(rule.column))
        for rule in presets.PLAUSIBILITY_RULES
        if isinstance(rule, presets.RangeRule) and rule.column in prepared.columns})
    sound = sound.withColumn("age_years", F.when(F.col("age_years").between(*ADULT_YEARS), F.col("age_years")))
    with_features = with_bmi(sound).select(
        "id", "clinic_id",
        *[null_nan(F.col(c).cast("double")).alias(c) for c in FEATURES if c != "is_male"],
        F.when(F.col("gender_label").isNotNull(),
               (F.col("gender_label") == "Masculino").cast("double")).alias("is_male"),
        to_status("cardio").alias("label_int"),
        (F.abs(F.xxhash64("id")) % HELD_OUT_BUCKETS == 0).alias("held_out"))
    return with_features.withColumn("label", F.col("label_int").cast("double"))


def spread(frame: DataFrame) -> DataFrame:
    """Spreads the narrow model rows evenly over the session's shuffle partitions.

    The fits pass over the rows many times, so they should not depend on how the table's files
    happen to be cut.
    """
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def risk_pipeline() -> Pipeline:
    imputed = [f"{c}_imputed" for c in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=list(FEATURES), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train(frame: DataFrame) -> PipelineModel:
    """Fits the pipeline on the labelled training rows."""
    training = frame.where(F.col("label").isNotNull() & ~F.col("held_out"))
    return risk_pipeline().fit(training)


def score(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """The disease probability and predicted class of every row."""
    scored = model.transform(frame)
    return scored.select(
        "id", "clinic_id", F.col("label_int").alias("cardio"), "held_out",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"))


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the labelled held-out rows."""
    rows = scored.where(F.col("held_out") & F.col("cardio").isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label")
    return evaluator.evaluate(rows.withColumn("label", F.col("cardio").cast("double")))


def cardio_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on the exam records and scores every exam."""
    frame = materialize(spread(model_frame(prepared_exams(spark, data_dir))), "risk_model_frame")
    return score(train(frame), frame)


# Probabilities are clipped this far from 0 and 1 before taking logs.
LOG_LOSS_EPSILON = 1e-15


def held_out_quality_by(scored: DataFrame, key: str = "clinic_id") -> DataFrame:
    """Held-out quality of the classifier per value of `key`.

    Counts, observed disease rate, mean predicted probability, accuracy, Brier score
    and log loss over the labelled held-out rows: sums of per-row terms, so Spark
    combines them in every task and a key holding a third of the rows costs no more
    than any other.
    """
    rows = scored.where(F.col("held_out") & F.col("cardio").isNotNull())
    y = F.col("cardio").cast("double")
    p = F.col("probability")
    p_safe = F.least(F.greatest(p, F.lit(LOG_LOSS_EPSILON)), F.lit(1 - LOG_LOSS_EPSILON))
    loss = -(y * F.log(p_safe) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p_safe))
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_held_out"),
        F.count_if(F.col("cardio") == 1).alias("n_positive"),
        F.avg(y).alias("observed_rate"),
        F.avg(p).alias("mean_probability"),
        F.avg((F.col("prediction") == F.col("cardio")).cast("double")).alias("accuracy"),
        F.avg((p - y) * (p - y)).alias("brier_score"),
        F.avg(loss).alias("log_loss"))


def cardio_risk_model_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on the exam records and reports held-out quality per clinic."""
    frame = materialize(spread(model_frame(prepared_exams(spark, data_dir))), "risk_model_frame")
    return held_out_quality_by(score(train(frame), frame))


def cross_fitted(frame: DataFrame, folds: int = 2) -> DataFrame:
    """The probability of every labelled exam from a model that saw no exam with the same id.

    Ids are dealt to `folds` parts by hash; each part is scored by a model trained on the others.
    """
    dealt = frame.where(F.col("label").isNotNull()).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(folds)))
    parts = [score(train(dealt.withColumn("held_out", F.col("fold") == k)), dealt.where(F.col("fold") == k))
             for k in range(folds)]
    return reduce(DataFrame.unionByName, parts)


def cardio_risk_model_auc_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the cross-fitted risks of each clinic's exams; one row for every clinic with exams."""
    exams = prepared_exams(spark, data_dir)
    frame = materialize(spread(model_frame(exams)), "risk_model_frame")
    areas = roc_areas(cross_fitted(frame), ["clinic_id"], "probability", F.col("cardio") == 1)
    clinics = frame.select("clinic_id").distinct()
    return clinics.join(areas, "clinic_id", "left").select("clinic_id", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_positive", "n_negative")], "auc")
