"""Queries that evaluate the models against star ratings."""

from pyspark.sql import DataFrame, SparkSession

from platewise.corpus import Corpus
from platewise.jobs import evaluation, training
from platewise.operators import lexicon_checks, metrics, validation
from platewise.operators.lexicon_checks import LEXICON_MODELS, tally_lexicon_models
from platewise.operators.scorecards import filter_has_restaurant
from platewise.placement import keeping_only_result
from platewise.sources.folders import create_scratch_folder


def evaluate_sentiment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full evaluation of the three models and return its summary."""
    return evaluation.evaluate(
        Corpus(spark, data_dir), create_scratch_folder(spark, "evaluation")
    ).read("model_summary")


@keeping_only_result
def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models with McNemar's test, using out-of-fold predictions for the classifier."""
    predictions = training.predict_out_of_fold(
        evaluation.with_lexicon_scores(Corpus(spark, data_dir))
    )
    return validation.run_mcnemar_tests(predictions, [*LEXICON_MODELS, "classifier"])


def lexicon_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon model's confusion matrix against the star labels, including zero counts."""
    return metrics.confusion_matrix(
        tally_lexicon_models(_load_scored_reviews(spark, data_dir))
    ).drop("support")


def lexicon_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon model's accuracy and support-weighted precision, recall and F1."""
    return metrics.compute_model_metrics(
        tally_lexicon_models(_load_scored_reviews(spark, data_dir))
    )


def lexicon_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lexicon model's precision, recall and F1 per label, with summary rows."""
    return metrics.classification_report(
        tally_lexicon_models(_load_scored_reviews(spark, data_dir))
    )


def lexicon_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each lexicon model and star label."""
    return lexicon_checks.compute_lexicon_roc_auc(_load_scored_reviews(spark, data_dir))


def valence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep valence score thresholds to find the one that best reproduces the star labels."""
    corpus = Corpus(spark, data_dir)
    return lexicon_checks.sweep_thresholds(corpus.valence.score(corpus.texts))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected agreement among the star labels and the two lexicon models."""
    return lexicon_checks.compute_rater_agreement(_load_scored_reviews(spark, data_dir))


def accuracy_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each lexicon model's classification errors by restaurant and direction."""
    errors = metrics.compute_error_breakdown(
        tally_lexicon_models(
            filter_has_restaurant(_load_scored_reviews(spark, data_dir)), "restaurant"
        )
    )
    return errors.select("model", *errors.drop("model").columns)


def _load_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = Corpus(spark, data_dir).prepare("texts", "valence", "polarity")
    return corpus.score(corpus.texts)
