"""Classify clients as bots or humans, using IPs labelled by analysts as training data.

Features describe an IP's behaviour and its most frequent user agent, never the address itself.
"""

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import FileStore
from logtally.functions.text import ascii_lower
from logtally.operators.activity import (
    address_activity,
    agent_usage,
    minute_activity,
    activity_pattern_stats,
)
from logtally.operators.frames import filter_not_null
from logtally.sinks.folders import replacing
from logtally.sources.archive import archive_rows
from logtally.sources.labels import get_latest_labels
from logtally.sources.records import with_event_time
from logtally.sources.tables import read_table
from logtally.workspace import materialize, scratch_path

log = logging.getLogger(__name__)

NEUTRAL_SCORE = 0.5

_HOLDOUT_SUFFIXES = ("0", "3", "7")
_COUNT_FEATURES = [
    "connection_count",
    "active_days",
    "active_minutes",
    "peak_minute_count",
    "visits",
    "clock_hours",
    "agent_count",
]
_RATIO_FEATURES = {
    "connections_per_minute": ("connection_count", "active_minutes"),
    "minutes_per_visit": ("active_minutes", "visits"),
    "visits_per_day": ("visits", "active_days"),
    "steady_share": ("steady_minutes", "active_minutes"),
}
# Declare both classes, even if the training labels contain only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def address_features(df: DataFrame) -> DataFrame:
    """Build one feature row per non-null IP, including IPs with no valid event time."""
    rows_with_ip = filter_not_null(df, "ip")
    minute_counts = materialize(minute_activity(with_event_time(rows_with_ip)))
    ip_stats = (
        agent_usage(rows_with_ip)
        .join(address_activity(minute_counts, "minute"), "ip", "left")
        .join(activity_pattern_stats(minute_counts), "ip", "left")
    )
    agent = ascii_lower(F.coalesce("main_agent", F.lit("")))
    return ip_stats.select(
        "ip",
        *(F.zeroifnull(name).alias(name) for name in _COUNT_FEATURES),
        *(
            F.zeroifnull(F.try_divide(*operands)).alias(name)
            for name, operands in _RATIO_FEATURES.items()
        ),
        F.length(agent).alias("agent_length"),
        F.regexp_extract_all(agent, F.lit("[a-z]{3,}+"), 0).alias("agent_words"),
    )


def fit_bot_model(train_df: DataFrame) -> PipelineModel:
    """Fit a random forest on labelled features. Training is deterministic for a given input."""
    feature_cols = [*_COUNT_FEATURES, *_RATIO_FEATURES, "agent_length", "word_counts"]
    stages = [
        HashingTF(
            inputCol="agent_words", outputCol="word_counts", numFeatures=64, binary=True
        ),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=7, minInstancesPerNode=2, seed=1),
    ]
    # Bootstrap sampling depends on row position, so the row order must be deterministic.
    num_partitions = train_df.sparkSession.sparkContext.defaultParallelism
    examples = train_df.repartition(num_partitions, "ip").sortWithinPartitions("ip")
    label = (
        F.col("verdict").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    return Pipeline(stages=stages).fit(examples.select("*", label))


def apply_bot_model(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add bot_score, from 0 to 1. Higher scores mean the IP is more likely to be a bot."""
    score = vector_to_array("probability")[1]
    return model.transform(features).select(*features.columns, score.alias("bot_score"))


def score_with_saved_model(df: DataFrame, folder: str) -> DataFrame:
    """Return (ip, bot_score) for the IPs in ``df``, using a model saved by ``train_and_score``."""
    model = PipelineModel.load(f"{folder}/model")
    return apply_bot_model(model, address_features(df)).select("ip", "bot_score")


def evaluate_holdout(scores: DataFrame) -> dict[str, int | float | None]:
    """Return the test set's class counts and ROC AUC, which is None if either class is missing."""
    test_df = scores.filter(F.col("label_role") == "test")
    bot_count, human_count = test_df.select(
        F.count_if("verdict"), F.count_if(~F.col("verdict"))
    ).first()
    roc_auc = None
    if bot_count and human_count:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="bot_score", numBins=0
        )
        roc_auc = evaluator.evaluate(
            test_df.withColumn("label", F.col("verdict").cast("double"))
        )
    return {
        "test_bots": bot_count,
        "test_people": human_count,
        "area_under_roc": roc_auc,
    }


def train_and_score(df: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Train a model, score every IP, and save the model and its holdout metrics to ``folder``.

    IPs ending in 0, 3 or 7 are held out, so the train/test split is stable across runs.
    If there are no training labels, no model is saved and every IP gets ``NEUTRAL_SCORE``.
    """
    spark = df.sparkSession
    split = (
        F.when(F.isnull("verdict"), "unlabelled")
        .when(F.substring("ip", -1, 1).isin(*_HOLDOUT_SUFFIXES), "test")
        .otherwise("train")
    )
    features_with_labels = address_features(df).join(
        get_latest_labels(labels), "ip", "left"
    )
    dataset = materialize(features_with_labels.withColumn("label_role", split))
    train_df = dataset.filter(F.col("label_role") == "train")
    output_cols = ["ip", "verdict", "label_role", "bot_score"]
    if train_df.isEmpty():
        log.warning("no verdict to learn from; every address is scored as undecided")
        return dataset.withColumn("bot_score", F.lit(NEUTRAL_SCORE)).select(output_cols)

    model = fit_bot_model(train_df)
    scores = apply_bot_model(model, dataset).select(output_cols)
    metrics = evaluate_holdout(scores)
    log.info("bot model quality: %s", metrics)
    with replacing(spark, folder) as staging_path:
        model.save(f"{staging_path}/model")
        FileStore(spark).write_text(f"{staging_path}/quality.json", json.dumps(metrics))
    return scores


def bot_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a bot classifier on the labelled IPs, and score every IP in the archive."""
    labels = read_table(spark, data_dir, "ip_labels")
    folder = model_dir or scratch_path(spark, "bot_model")
    return train_and_score(archive_rows(spark, data_dir), labels, folder)
