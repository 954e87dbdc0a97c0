"""Queries that train and evaluate models on star ratings. Any saved models are written to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platewise.corpus import Corpus
from platewise.jobs import annotation, lexicon, retraining, training
from platewise.jobs.evaluation import evaluate_holdout, with_lexicon_scores
from platewise.operators import metrics, validation
from platewise.operators.classifier import PROBABILITY_COLUMNS
from platewise.operators.labelling import filter_labelled
from platewise.placement import keeping_only_result
from platewise.sources.folders import create_scratch_folder


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled reviews to a deterministic 75/25 train/test split, stratified by label."""
    corpus = Corpus(spark, data_dir)
    return filter_labelled(corpus.reviews).select(
        "review_id", "true_label", corpus.split.alias("split")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled reviews to five stratified folds without shuffling."""
    corpus = Corpus(spark, data_dir)
    return filter_labelled(corpus.reviews).select(
        "review_id", "true_label", corpus.fold.alias("fold")
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, and return its weights per term and label."""
    return training.train(
        Corpus(spark, data_dir), create_scratch_folder(spark, "model")
    ).read("classifier_weights")


@keeping_only_result
def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's label and probabilities for each review, with its train/test assignment."""
    corpus = Corpus(spark, data_dir).prepare("vectors", "split")
    classifier = training.load_classifier(
        training.train(corpus, create_scratch_folder(spark, "model"))
    )
    predictions = classifier.predict(corpus.vectors).withColumn("split", corpus.split)
    return predictions.select(
        "review_id", "true_label", "split", "classifier_label", *PROBABILITY_COLUMNS
    )


@keeping_only_result
def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that contribute most to each review's predicted label."""
    corpus = Corpus(spark, data_dir)
    return training.fit_on_split(corpus).explain(
        corpus.vectors.select("review_id", "features")
    )


def annotate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each review with its rating label, cleaned text and predictions from all three models."""
    output = annotation.annotate(
        Corpus(spark, data_dir), create_scratch_folder(spark, "annotation")
    )
    return output.read(annotation.ANNOTATED).select(
        "review_id",
        "restaurant",
        "rating",
        *annotation.TEXT_COLUMNS,
        "split",
        "classifier_label"
    )


@keeping_only_result
def classifier_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of rating labels against predicted labels on the holdout set."""
    return metrics.confusion_matrix(
        evaluate_holdout(Corpus(spark, data_dir)).drop("model")
    )


@keeping_only_result
def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy on each of five folds, with the mean and spread across folds."""
    return validation.fold_accuracies(
        training.predict_out_of_fold(Corpus(spark, data_dir))
    )


@keeping_only_result
def cross_validate_without_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold accuracy, fitting the vocabulary on the training folds only to avoid leakage."""
    corpus = Corpus(spark, data_dir).prepare("cleaned", "fold")
    return validation.cross_validate_without_leakage(
        corpus.cleaned.withColumn("fold", corpus.fold)
    )


@keeping_only_result
def classifier_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and ROC AUC per label from out-of-fold predictions."""
    return validation.build_label_report(
        training.predict_out_of_fold(Corpus(spark, data_dir))
    )


@keeping_only_result
def classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's calibration curve from out-of-fold predictions."""
    return validation.compute_calibration_curve(
        training.predict_out_of_fold(Corpus(spark, data_dir))
    )


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout accuracy and log loss for six vocabulary size and regularisation settings, saving the best."""
    return training.tune(
        Corpus(spark, data_dir), create_scratch_folder(spark, "tuning")
    ).read("trials")


@keeping_only_result
def classifier_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's learning curve, with the valence model as a baseline."""
    corpus = Corpus(spark, data_dir).prepare("vectors", "fold", "valence")
    valence_labels = corpus.valence.score(corpus.texts.withColumn("fold", corpus.fold))
    return validation.compute_learning_curve(
        corpus.folded_vectors(), corpus.vocabulary, valence_labels
    )


@keeping_only_result
def balanced_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether balanced class weights improve predictions for the minority classes."""
    corpus = Corpus(spark, data_dir)
    return validation.compare_class_weightings(
        corpus.folded_vectors(), corpus.vocabulary
    )


@keeping_only_result
def fit_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the blend weights of the three models to the star ratings."""
    return validation.blend_weights(
        training.predict_out_of_fold(with_lexicon_scores(Corpus(spark, data_dir)))
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving and retrained classifiers on held-out feed lines and report the promotion decision."""
    output = retraining.retrain(
        Corpus(spark, data_dir), create_scratch_folder(spark, "models")
    )
    decision = output.read(retraining.DECISIONS).first()
    column_types = {"n_train": "long", "idf_sum": "double", "promoted": "boolean"}
    return output.read(retraining.VERDICTS).withColumns(
        {
            name: lit(decision[name]).cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def learn_valence_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare valences learned from ratings with the supplied ones, including each lexicon's holdout accuracy."""
    return lexicon.learn_lexicon(
        Corpus(spark, data_dir), create_scratch_folder(spark, "lexicon")
    ).read(lexicon.WORDS)
