"""Sampling, splits, model fitting and evaluation on Spark MLlib.

Metrics are single aggregations over the scored rows; the exact ROC-AUC uses a distributed
prefix sum over distinct scores, so no step collects the predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.keys import number_rows, running_sum
from quarry.session import new_work_dir


def store_model(model: PipelineModel, spark) -> PipelineModel:
    """Save a fitted pipeline under the shared root and return the stored copy.

    Scoring then runs with the stored model, which carries no training summary (a summary
    keeps a reference to the session that tasks cannot serialize), and the model outlives
    the driver that trained it.
    """
    path = new_work_dir(spark, "model")
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def save_model(model: PipelineModel, root: str, name: str) -> None:
    """Store a fitted pipeline under ``root`` by name, in place of an earlier one."""
    model.write().overwrite().save(f"{root}/models/{name}")


def load_model(root: str, name: str) -> PipelineModel:
    """The pipeline stored under ``root`` by name."""
    return PipelineModel.load(f"{root}/models/{name}")


def hash_sample(df: DataFrame, key_text: Column, modulus: int = 500) -> DataFrame:
    """Rows whose MD5 of ``key_text`` (first 15 hex digits as an integer) is 0 mod ``modulus``:
    a repeatable sample that any engine with MD5 can reproduce."""
    h = F.conv(F.substring(F.md5(key_text), 1, 15), 16, 10).cast("bigint")
    return df.where(F.pmod(h, F.lit(modulus)) == 0)


def sequential_split(df: DataFrame, order: Sequence[str], fraction: float = 0.2, name: str = "split") -> DataFrame:
    """The first ``floor((1 - fraction) * n)`` rows in ``order`` are train, the rest test."""
    numbered = number_rows(df, order, "__seq")
    n = df.select(F.count(F.lit(1))).scalar()
    cut = F.floor(n * F.lit(1.0 - fraction))
    return numbered.withColumn(name, F.when(F.col("__seq") <= cut, "train").otherwise("test")).drop("__seq")


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str], features: str = "features") -> list:
    """Index and one-hot encode the strings (unseen values get their own slot), then assemble."""
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    if categorical:
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical], outputCols=encoded,
                                    handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=list(numeric) + encoded, outputCol=features, handleInvalid="keep"))
    return stages


def train_linear(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str,
                 l2: float = 0.1, max_iter: int = 30) -> PipelineModel:
    """Ridge regression with an intercept on standardised features, solved by normal equations."""
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=l2, elasticNetParam=0.0,
                          maxIter=max_iter, solver="normal", standardization=True, fitIntercept=True)
    return store_model(Pipeline(stages=feature_pipeline(numeric, categorical) + [lr]).fit(df), df.sparkSession)


def train_logistic(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str,
                   l2: float = 0.1, max_iter: int = 20, tol: float = 1e-6) -> PipelineModel:
    """Binary logistic regression, no class weights."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=l2, elasticNetParam=0.0,
                            maxIter=max_iter, tol=tol, standardization=True, fitIntercept=True, family="binomial")
    return store_model(Pipeline(stages=feature_pipeline(numeric, categorical) + [lr]).fit(df), df.sparkSession)


def train_boosted_trees(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str,
                        validation_flag: str, rounds: int = 15, depth: int = 5, rate: float = 0.2) -> PipelineModel:
    """Gradient-boosted regression trees with early stopping on the rows flagged for validation.

    The one-hot indicators enter the trees as plain 0/1 columns (a split at 0.5 is the same
    as a two-way categorical split); without categorical metadata the learner does not
    require at least as many bins, and so rows, as the largest category count.
    """
    features = Pipeline(stages=feature_pipeline(numeric, categorical)).fit(df)
    rows = features.transform(df).withColumn("features", F.col("features").alias("features", metadata={}))
    gbt = GBTRegressor(featuresCol="features", labelCol=label, maxIter=rounds, maxDepth=depth, stepSize=rate,
                       validationIndicatorCol=validation_flag, validationTol=0.01, seed=7)
    return PipelineModel(stages=[*features.stages, gbt.fit(rows)])


def positive_probability(scored: DataFrame, name: str = "probability_1") -> DataFrame:
    return scored.withColumn(name, vector_to_array("probability").getItem(1))


def regression_metrics(preds: DataFrame, actual: str, pred: str) -> DataFrame:
    """MAE, MSE, RMSE and R² = 1 - SSE / SST (SST around the mean); NULL when there are no rows."""
    err = F.col(pred) - F.col(actual)
    agg = preds.agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs(err)).alias("sae"), F.sum(err * err).alias("sse"),
                    F.var_pop(F.when(err.isNotNull(), F.col(actual))).alias("variance"))
    n = F.nullif(F.col("n"), F.lit(0)).cast("double")
    sst = F.col("variance") * n
    return agg.select((F.col("sae") / n).alias("mae"), (F.col("sse") / n).alias("mse"),
                      F.sqrt(F.col("sse") / n).alias("rmse"),
                      (F.lit(1.0) - F.col("sse") / F.nullif(sst, F.lit(0.0))).alias("r2"))


def confusion_counts(preds: DataFrame, actual: str, predicted: str) -> list[Column]:
    a, p = F.col(actual), F.col(predicted)
    return [F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 0)).alias("tn"),
            F.count_if((a == 0) & (p == 1)).alias("fp"), F.count_if((a == 1) & (p == 0)).alias("fn")]


def ratio_metrics(tp: Column, tn: Column, fp: Column, fn: Column) -> list[Column]:
    """Accuracy, precision, recall and F1 = 2TP / (2TP + FP + FN); NULL on a zero denominator."""
    d = lambda c: F.nullif(c, F.lit(0)).cast("double")
    return [((tp + tn) / d(tp + tn + fp + fn)).alias("accuracy"), (tp / d(tp + fp)).alias("precision"),
            (tp / d(tp + fn)).alias("recall"), (2 * tp / d(2 * tp + fp + fn)).alias("f1")]


def roc_auc(preds: DataFrame, actual: str, score: str) -> Column:
    """Exact ROC-AUC with tied scores counted half, as a scalar subquery.

    Rows are first reduced to (score, positives, negatives); a distributed prefix sum over the
    distinct scores gives the negatives ranked below each score.
    """
    per_score = preds.groupBy(F.col(score).alias("__s")).agg(
        F.count_if(F.col(actual) == 1).alias("__pos"), F.count_if(F.col(actual) == 0).alias("__neg"))
    ranked = running_sum(per_score, ["__s"], "__neg", "__neg_upto")
    pairs = ranked.agg(
        F.sum(F.col("__pos") * (F.col("__neg_upto") - F.col("__neg") + 0.5 * F.col("__neg"))).alias("__num"),
        F.sum("__pos").alias("__p"), F.sum("__neg").alias("__n"))
    auc = pairs.select(F.col("__num") / F.nullif(F.col("__p") * F.col("__n"), F.lit(0)).cast("double"))
    return auc.scalar()


def classifier_metrics(preds: DataFrame, actual: str, predicted: str, prob: str, eps: float = 1e-15) -> DataFrame:
    """Precision, recall, accuracy, F1, exact ROC-AUC and log loss (probability clipped)."""
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1.0 - eps))
    loss = -(F.col(actual) * F.log(p) + (F.lit(1) - F.col(actual)) * F.log(F.lit(1.0) - p))
    agg = preds.agg(*confusion_counts(preds, actual, predicted), F.avg(loss).alias("log_loss"))
    accuracy, precision, recall, f1 = ratio_metrics(*(F.col(c) for c in ("tp", "tn", "fp", "fn")))
    return agg.select(precision, recall, accuracy, f1, roc_auc(preds, actual, prob).alias("roc_auc"), "log_loss")


def confusion_matrix(preds: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row per actual class (0 and 1) with counts per predicted class, zeros included."""
    agg = preds.agg(*confusion_counts(preds, actual, predicted))
    return agg.selectExpr("stack(2, 0, tn, fp, 1, fn, tp) as (actual_class, predicted_0, predicted_1)").select(
        F.col("actual_class").cast("int"), F.col("predicted_0").cast("bigint"), F.col("predicted_1").cast("bigint"))
