"""Prediction of a file's design section from its content, for files whose names don't include one."""

from __future__ import annotations

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.rules import Rules
from plumbline.runtime import storage
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import run_concurrently

log = logging.getLogger(__name__)

_NUM_FEATURES = 1 << 15
_SMOOTHING = 0.05
_HOLDOUT_MODULUS = 5
_FILE_KEY = ["project_id", "file_id", "section"]


def file_features(named_rows: DataFrame, rules: Rules) -> DataFrame:
    """Build category and family ``tokens`` and assign a ``split`` for each file with model elements.

    Tokens are hashed into buckets before aggregation, which bounds the array size for any file.
    """
    hashes = (
        F.pmod(F.xxhash64(name), F.lit(_NUM_FEATURES))
        for name in ("category_id", "family_name")
    )
    split = (
        F.when(F.col("section") == rules.other_section, "unlabelled")
        .when(F.col("file_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return (
        named_rows.filter("is_model")
        .select(*_FILE_KEY, F.explode(F.array(*hashes)).alias("token"))
        .groupBy(*_FILE_KEY)
        .agg(F.collect_set("token").alias("tokens"))
        .withColumn("split", split)
    )


def fit(features: DataFrame) -> PipelineModel | None:
    """Fit the classifier on the training split, or return None if the split is empty.

    Naive Bayes only sums counts, so training takes a single pass and is deterministic.
    """
    train_df = features.filter(F.col("split") == "train")
    if train_df.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="section", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Return each file's ``predicted_section`` and ``confidence``, or nulls if there is no model."""
    predicted_section = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    if model:
        model_input = features.withColumnRenamed("section", "named_section")
        features = model.transform(model_input).withColumnRenamed(
            "named_section", "section"
        )
        predicted_section = F.get(
            F.lit(list(model.stages[0].labels)), F.col("prediction").cast("int")
        )
        confidence = F.array_max(vector_to_array(F.col("probability")))
    return features.select(
        *_FILE_KEY,
        "split",
        predicted_section.alias("predicted_section"),
        confidence.alias("confidence"),
    )


def held_out_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the file count and prediction accuracy of the test split."""
    is_correct = (F.col("predicted_section") == F.col("section")).cast("int")
    test_df = predictions.filter(F.col("split") == "test")
    summary = test_df.agg(
        F.count("*").alias("test_files"), F.avg(is_correct).alias("accuracy")
    )
    return summary.first().asDict()


def train_and_predict(
    named_rows: DataFrame, rules: Rules, output_dir: str
) -> DataFrame:
    """Train, predict every file's section, and save ``model`` and ``accuracy.json`` to a new directory.

    To reuse the model in later runs, pass ``PipelineModel.load(f"{output_dir}/model")`` to `predict`.
    """
    spark = named_rows.sparkSession
    features = materialize(file_features(named_rows, rules), "file-features")
    model = fit(features)
    predictions = predict(model, features)
    metrics, _ = run_concurrently(
        spark,
        lambda: held_out_accuracy(predictions),
        lambda: model and model.save(f"{output_dir}/model"),
    )
    storage.create_text(spark, f"{output_dir}/accuracy.json", json.dumps(metrics))
    log.info("Section model at %s: %s", output_dir, metrics)
    return predictions
