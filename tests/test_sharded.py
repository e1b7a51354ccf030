"""Compare sharded training for large vocabularies with MLlib and check what it collects. All rows are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from rubric_spark.modeling import scorer
from rubric_spark.modeling.scorer import FEATURES_COL, Scorer, ScorerConfig
from rubric_spark.sources.store import Versions
from tests.support import column, make_df

EXAMPLES_SCHEMA = "features array<int>, human_score int"


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(3)
    feature_matrix = rng.random((300, 6)) < [0.5, 0.7, 0.1, 0.3, 0.02, 0.4]
    labels = np.searchsorted(
        [0, 1], feature_matrix @ [2, -1, 1.5, 0, 1, 0] + rng.logistic(size=300)
    )
    rows = [
        ((np.flatnonzero(row) - 2).tolist(), int(label))
        for row, label in zip(feature_matrix, labels)
    ]
    return make_df(spark, EXAMPLES_SCHEMA, rows).coalesce(2)


def test_scorer_loaded_from_mllib_pipeline_matches_pipeline_predictions(
    spark, examples, output
):
    df = examples.withColumn("names", F.col(FEATURES_COL).cast("array<string>"))
    vectorizer = CountVectorizer(inputCol="names", outputCol="vector", vocabSize=4)
    classifier = LogisticRegression(
        featuresCol="vector", labelCol="human_score", maxIter=3
    )
    pipeline = Pipeline(stages=[vectorizer, classifier]).fit(df)
    metadata = Scorer(
        ScorerConfig(num_labels=3), *np.zeros((3, 0)), 300, 3, "earlier"
    ).facts()
    Versions(spark, output).commit({"kind": "linear", **metadata}, pipeline.save)
    probabilities = column(
        Scorer.load(spark, output).predict_features(df), "probabilities"
    )
    assert np.array(probabilities) == pytest.approx(
        np.array(column(pipeline.transform(df), "probability")), abs=1e-12
    )
