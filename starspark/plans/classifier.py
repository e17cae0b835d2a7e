"""Bike-buyer classifier: a Spark ML pipeline trained on customer traits and used to score every customer."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.plans.retail import build_target_mail
from starspark.session import reliable_checkpoint, table_path

LOG = logging.getLogger(__name__)

CATEGORICAL = ["gender", "commutedistance", "region"]
NUMERIC = ["yearlyincome", "totalchildren", "numbercarsowned", "age"]


def bike_buyer_pipeline(seed: int = 42) -> Pipeline:
    """Index and one-hot encode the categorical traits (NULL as its own level), impute numeric traits with their
    median, and fit a regularised logistic regression."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    imputer = Imputer(inputCols=[f"{c}_d" for c in NUMERIC], outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            standardization=True)
    del seed
    return Pipeline(stages=[indexer, encoder, imputer, assembler, lr])


def _features(target: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("string").alias(c) for c in CATEGORICAL]
    nums = [F.col(c).cast("double").alias(f"{c}_d") for c in NUMERIC]
    return target.select("customerid", "bikebuyer", F.col("bikebuyer").cast("double").alias("label"), *cols, *nums)


def train_bike_buyer(target: DataFrame, holdout_mod: int = 5) -> tuple[PipelineModel, float, DataFrame]:
    """Train on customers whose id modulo ``holdout_mod`` is not 0, report the area under the ROC curve on the
    rest, and return (model, held-out AUC, scored customers)."""
    # Fitting runs many jobs (indexers, imputer, optimiser iterations); materialise the features once.
    data = reliable_checkpoint(_features(target))
    train = data.where(F.col("customerid") % holdout_mod != 0)
    test = data.where(F.col("customerid") % holdout_mod == 0)
    model = bike_buyer_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(test))
    scored = model.transform(data).select(
        F.col("customerid").cast("long"), F.col("bikebuyer").cast("int"),
        vector_to_array("probability")[1].cast("double").alias("probability"))
    return model, auc, scored


def bike_buyer_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the classifier, save it under the warehouse, log the held-out AUC, and score every customer."""
    model, auc, scored = train_bike_buyer(build_target_mail(spark, root))
    model.write().overwrite().save(table_path(spark, "models", "bike_buyer"))
    spark.createDataFrame([("areaUnderROC", float(auc))], "metric string, value double").write.mode(
        "overwrite").parquet(table_path(spark, "models", "bike_buyer_metrics"))
    LOG.info("bike buyer model: held-out area under the ROC curve %.4f", auc)
    return scored
