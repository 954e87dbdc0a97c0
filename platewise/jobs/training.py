"""Fit, save and load the vocabulary and the classifier. Models are saved as plain tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from platewise.corpus import Corpus, self_cleaning
from platewise.functions.labels import LABELS
from platewise.operators import validation
from platewise.operators.classifier import INTERCEPT, Classifier, is_packed_fit
from platewise.operators.features import Vocabulary
from platewise.operators.labelling import TRAIN
from platewise.placement import create_local_df
from platewise.sources.outputs import Output

log = logging.getLogger(__name__)

WEIGHTS = "classifier_weights"


@self_cleaning
def fit_vocabulary(corpus: Corpus, output_dir: str) -> Output:
    """Publish `vocabulary`: the terms of the stored reviews and their IDF weights, for use on new reviews."""
    return Output(corpus.spark, output_dir).publish(
        {"vocabulary": corpus.vocabulary.to_table(corpus.spark)}
    )


@self_cleaning
def train(corpus: Corpus, output_dir: str) -> Output:
    """Train on the training split. Publishes the model tables and `training_reviews`, the ids of the reviews used."""
    tables = build_model_tables(corpus, fit_on_split(corpus))
    train_ids = corpus.reviews.where(corpus.split == TRAIN).select("review_id")
    return Output(corpus.spark, output_dir).publish(
        tables | {"training_reviews": train_ids}
    )


@self_cleaning
def train_on_all(corpus: Corpus, output_dir: str) -> Output:
    """Train on all labelled reviews, with no held-out set. Publishes the model tables."""
    return Output(corpus.spark, output_dir).publish(
        build_model_tables(corpus, fit_on_all(corpus))
    )


@self_cleaning
def tune(corpus: Corpus, output_dir: str) -> Output:
    """Tune the vocabulary size and regularisation strength. Publishes `trials` and the best model's tables."""
    corpus.prepare("cleaned", "fold")
    trials, best_model = validation.tune_hyperparameters(
        corpus.cleaned.withColumn("fold", corpus.fold)
    )
    return Output(corpus.spark, output_dir).publish(
        build_model_tables(corpus, best_model) | {"trials": trials}
    )


def fit_on_split(corpus: Corpus, sizes: Mapping[str, int] | None = None) -> Classifier:
    """Fit a classifier on the training split. `sizes` optionally gives precomputed row counts per label."""
    corpus.prepare("vocabulary", "split")
    return _fit_where(corpus, corpus.split == TRAIN, sizes)


def fit_on_all(corpus: Corpus) -> Classifier:
    """Fit a classifier on all labelled reviews."""
    return _fit_where(corpus, col("true_label").isNotNull())


def _fit_where(
    corpus: Corpus, condition: Column, sizes: Mapping[str, int] | None = None
) -> Classifier:
    """Fit on matching rows. Large fits vectorize the cleaned text while packing, unless vectors are already stored."""
    if sizes is None:
        sizes = dict(
            corpus.cleaned.where(condition).groupBy("true_label").count().collect()
        )
    use_cleaned_text = is_packed_fit(
        sum(sizes.values()), corpus.vocabulary
    ) and not corpus.has_built("vectors")
    input_df = corpus.cleaned if use_cleaned_text else corpus.vectors
    return Classifier.fit(input_df.where(condition), corpus.vocabulary, sizes=sizes)


def predict_out_of_fold(corpus: Corpus) -> DataFrame:
    """Return every labelled review with the prediction of a classifier fitted on the other folds."""
    return validation.out_of_fold(corpus.folded_vectors(), corpus.vocabulary)


def build_model_tables(corpus: Corpus, model: Classifier) -> dict[str, DataFrame]:
    """Build the tables used to save a classifier, keyed by table name."""
    spark = corpus.spark
    summary = (model.training_rows, model.iterations, model.converged)
    log.info("trained on %d reviews in %d iterations; converged: %s", *summary)
    return {
        "vocabulary": model.vocabulary.to_table(spark),
        "label_codes": create_local_df(
            spark, enumerate(LABELS), "label_id int, label string"
        ),
        WEIGHTS: model.weight_table(spark),
        "training_summary": create_local_df(
            spark, [summary], "training_rows bigint, iterations int, converged boolean"
        ),
    }


def load_vocabulary(output: Output) -> Vocabulary:
    """Load the vocabulary saved in an output folder."""
    return Vocabulary.from_table(output.read("vocabulary"))


def load_classifier(output: Output) -> Classifier:
    """Load the classifier saved in an output folder."""
    vocabulary = load_vocabulary(output)
    saved_weights = {
        (row.label, row.term): row.weight for row in output.read(WEIGHTS).collect()
    }
    labels = [label for label in LABELS if (label, INTERCEPT) in saved_weights]
    weights = {
        label: [saved_weights[label, term] for term in [*vocabulary.terms, INTERCEPT]]
        for label in labels
    }
    summary = output.read("training_summary").first()
    return Classifier(vocabulary, weights, summary.training_rows, summary.iterations)
