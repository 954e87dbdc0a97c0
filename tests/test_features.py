"""Test batched computation of term counts, feature vectors and margins. The cleaned texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from platewise.functions.text import extract_unigrams_and_bigrams
from platewise.operators.classifier import Classifier, predict_with_models
from platewise.operators.features import (
    Vocabulary,
    count_terms_per_review,
    aggregate_term_totals,
)
from platewise.placement import create_local_df
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def cleaned(spark):
    rng = random.Random(4)
    words = ["", "a", "\U0001d41a", "pie", "pot", "soigné", "饺子", "good", "bad"]
    texts = [
        None,
        "",
        *(" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(300)),
    ]
    rows = [
        (review_id, review_id % 3 or None, text) for review_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, "review_id long, fold int, clean_review string")


def test_term_totals_are_aggregated_without_explode(cleaned):
    totals_df = aggregate_term_totals(cleaned, "fold")
    assert "Generate" not in get_physical_plan(totals_df)
    assert_same_rows(
        totals_df,
        count_terms_per_review(cleaned)
        .groupBy("term", "fold")
        .agg(F.sum("n"), count("*")),
    )


def test_vectors_match_mllib_exactly(cleaned):
    vocabulary = Vocabulary.fit(cleaned, 20)
    expected_df = cleaned.withColumn(
        "terms", extract_unigrams_and_bigrams(col("clean_review"))
    )
    idf = Vectors.dense([entry.idf for entry in vocabulary.entries])
    for stage in (
        CountVectorizerModel.from_vocabulary(vocabulary.terms, "terms", "counts"),
        ElementwiseProduct(scalingVec=idf, inputCol="counts", outputCol="products"),
        Normalizer(inputCol="products", outputCol="features"),
    ):
        expected_df = stage.transform(expected_df)
    vectors_df = vocabulary.vectorize(cleaned).select("review_id", "features")
    assert "lambdafunction" not in get_physical_plan(vectors_df)
    assert dict(vectors_df.collect()) == dict(
        expected_df.select(*vectors_df.columns).collect()
    )


def test_classify_uses_single_udf_and_matches_vector_predictions(cleaned):
    vocabulary = Vocabulary.fit(cleaned, 20)
    rng = random.Random(1)
    weights = {
        label: [rng.uniform(-2, 2) for _ in range(21)]
        for label in ("Negative", "Positive")
    }
    model = Classifier(vocabulary, weights, 0, 0)
    vectors_df = vocabulary.vectorize(cleaned)
    plan = get_physical_plan(model.classify(cleaned))
    assert plan.count("EvalPython") == 1 and "lambdafunction" not in plan
    assert_same_rows(
        model.classify(cleaned), model.predict(vectors_df).drop("features"), tolerance=0
    )
    predictions = predict_with_models(
        vectors_df, [model, model], col("fold") - 1
    ).collect()
    assert Counter((row.fold is None, row.p_neutral) for row in predictions) == {
        (True, None): 101,
        (False, 0.0): 201,
    }
