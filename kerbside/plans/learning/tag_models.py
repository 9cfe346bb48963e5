"""Classifiers that impute missing map attributes from existing tags.

Both models hold out the POIs whose id is divisible by five and log an evaluation metric on that set.
Each is saved as a Spark ML pipeline that expects the ``tokens`` column built by ``tokenise_tags``.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    lit,
    map_entries,
    map_keys,
    size,
    transform,
    when,
)

from kerbside.functions import tags
from kerbside.functions.text import folded
from kerbside.operators.pois import ELEMENT_KEY, POI_KEY, classify_elements
from kerbside.plans.inputs import Inputs
from kerbside.settings import CATEGORY_NAMES
from kerbside.sources.scratch import checkpoint, new_scratch_path

log = logging.getLogger(__name__)

CATEGORY_KEYS = ("amenity", "shop")
SEATING_KEYS = ("indoor_seating", "outdoor_seating")

_NUM_HASHED_FEATURES = 2**15
_DATASET_SPLIT_EXPR = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN poi_id % 5 = 0 THEN 'holdout' ELSE 'train' END"


def tokenise_tags(excluded_keys: Sequence[str], *extra_tokens: Column) -> Column:
    """Build ``tokens`` from the element type, ``extra_tokens``, and each tag's key and ``key=value`` pair."""
    usable_tags = tags.non_empty_tags(excluded_keys)
    key_value_tokens = transform(
        map_entries(usable_tags),
        lambda tag: concat_ws("=", tag["key"], folded(tag["value"])),
    )
    return concat(
        array(col("type"), *extra_tokens), map_keys(usable_tags), key_value_tokens
    ).alias("tokens")


def predict_poi_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a category for tagged elements that have no ``amenity``, ``shop`` or ``tourism`` tag.

    Returns those elements and the holdout POIs, each with its predicted category and probability.
    """
    map_elements = (
        Inputs(spark, data_dir)
        .table("map_elements")
        .filter(col("type").isin(*tags.SEARCHED_TYPES))
    )
    is_uncategorised = (size("tags") > 0) & ~arrays_overlap(
        map_keys("tags"), lit([*CATEGORY_KEYS, "tourism"])
    )
    elements = classify_elements(
        map_elements.filter(tags.category().isNotNull() | is_uncategorised),
        tokenise_tags(CATEGORY_KEYS),
    )
    category_names = lit(list(CATEGORY_NAMES))
    label = array_position(category_names, col("category")) - 1
    examples = elements.select(*POI_KEY, "tokens", label.alias("label")).distinct()

    scored = _fit_and_score(
        examples,
        len(CATEGORY_NAMES),
        f"{output_dir or new_scratch_path(spark, 'category')}/model",
    )
    predicted_index = array_position("chances", array_max("chances")).cast("int")
    predictions = checkpoint(
        scored.filter("subset != 'train'").select(
            *ELEMENT_KEY,
            "subset",
            "category",
            element_at(category_names, predicted_index).alias("predicted_category"),
            array_max("chances").alias("confidence"),
        )
    )
    accuracy = predictions.selectExpr(
        "avg(int(category = predicted_category))"
    ).first()[0]
    log.info("Held-out accuracy of the category model: %s", accuracy)
    return predictions


def impute_seating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the probability that each POI has seating, since the mart treats a missing tag as "no"."""
    is_labelled = coalesce(*map(tags.tag, SEATING_KEYS)).isNotNull()
    label = when(is_labelled, tags.has_seating().cast("int")).alias("label")
    examples = Inputs(spark, data_dir).staged_pois(
        label, tokenise_tags(SEATING_KEYS, tags.category())
    )

    scored = _fit_and_score(
        examples, 2, f"{output_dir or new_scratch_path(spark, 'seating')}/model"
    )
    predictions = checkpoint(
        scored.selectExpr(
            *POI_KEY,
            "subset",
            "label = 1 AS has_seating",
            "chances[1] AS seating_probability",
        )
    )
    holdout = predictions.filter("subset = 'holdout'").selectExpr(
        "double(has_seating) AS label", "seating_probability"
    )
    if not holdout.isEmpty():
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="seating_probability"
        ).evaluate(holdout)
        log.info("Held-out area under the ROC curve of the seating model: %s", roc_auc)
    return predictions


def _fit_and_score(examples: DataFrame, num_classes: int, model_path: str) -> DataFrame:
    """Train and save a model predicting ``label`` from ``tokens``; add ``subset`` and class probabilities (``chances``)."""
    examples = checkpoint(examples.withColumn("subset", expr(_DATASET_SPLIT_EXPR)))
    # Add one empty example per class as a prior, so classes missing from the data get a small probability.
    prior = examples.sparkSession.range(num_classes, numPartitions=1).selectExpr(
        "array() AS tokens", "id AS label"
    )
    training = (
        examples.filter("subset = 'train'").select("tokens", "label").union(prior)
    )
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        ),
        LogisticRegression(regParam=0.003, standardization=False, maxIter=30, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(training).write().overwrite().save(model_path)
    # Score with the reloaded model to avoid serialising the training summary into every task.
    return (
        PipelineModel.load(model_path)
        .transform(examples)
        .withColumn("chances", vector_to_array("probability"))
    )
