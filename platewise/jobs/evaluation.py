"""Evaluate the three models against rating-derived labels and export the data for the standard charts."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from platewise.corpus import Corpus, self_cleaning
from platewise.jobs.training import fit_on_split
from platewise.operators import metrics, summaries, validation
from platewise.operators.classifier import Classifier
from platewise.operators.labelling import TEST, filter_labelled
from platewise.operators.lexicon_checks import tally_lexicon_models
from platewise.placement import (
    map_concurrently,
    create_local_df,
    materialize,
    run_concurrently,
    store,
)
from platewise.sources.formats import require_format
from platewise.sources.outputs import Output

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """Intermediate results shared by the evaluation tables, each computed once."""

    scores: DataFrame
    tallies: DataFrame
    folds: DataFrame

    @classmethod
    def of(cls, corpus: Corpus) -> "Evaluation":
        """Evaluate the lexicon models on all labelled reviews, and the classifier on held-out reviews only."""
        corpus.prepare("vectors", "split", "fold", "valence", "polarity")
        labelled = filter_labelled(corpus.vectors).withColumns(
            {"split": corpus.split, "fold": corpus.fold}
        )

        def evaluate_classifier() -> list[DataFrame]:
            predictions, classifier = validation.predict_out_of_fold_and_fit_split(
                labelled, corpus.vocabulary
            )
            results = [
                _evaluate_on_test_split(corpus, classifier),
                validation.fold_accuracies(predictions),
            ]
            return map_concurrently(corpus.spark, materialize, results)

        def evaluate_lexicons() -> tuple[DataFrame, DataFrame]:
            scored = store(
                summaries.replace_text_with_blank_flag(corpus.score(corpus.texts))
            )
            return scored, materialize(tally_lexicon_models(scored))

        # Run concurrently so that lexicon scoring uses the cores left idle between training iterations.
        (holdout_counts, folds), (scores, lexicon_counts) = run_concurrently(
            corpus.spark, evaluate_classifier, evaluate_lexicons
        )
        return cls(scores, lexicon_counts.unionByName(holdout_counts), folds)

    def comparison(self) -> DataFrame:
        """Return one row of metrics per model, including cross-validated accuracy for the classifier."""
        cv_metrics = self.folds.select(
            lit("classifier").alias("model"), "cv_mean", "cv_std"
        ).distinct()
        return metrics.compute_model_metrics(self.tallies).join(
            cv_metrics, "model", "left"
        )

    def confusion(self, model: str) -> DataFrame:
        return metrics.confusion_matrix(self.tallies.where(col("model") == model))


def with_lexicon_scores(corpus: Corpus) -> Corpus:
    """Return the corpus with both lexicon models' scores and labels alongside its feature vectors."""
    score_columns = ("valence_score", "valence_label", "polarity", "polarity_label")
    return corpus.carrying(
        lambda reviews: corpus.score(reviews).drop("review", "posted_at"),
        *score_columns,
    )


def evaluate_holdout(
    corpus: Corpus, training_sizes: Mapping[str, int] | None = None
) -> DataFrame:
    """Train the classifier and return its confusion counts on the test split."""
    return _evaluate_on_test_split(
        corpus, fit_on_split(corpus.prepare("vectors", "split"), training_sizes)
    )


def _evaluate_on_test_split(corpus: Corpus, classifier: Classifier) -> DataFrame:
    return metrics.tally(
        classifier.predict(corpus.vectors.where(corpus.split == TEST)), ["classifier"]
    )


@self_cleaning
def evaluate(corpus: Corpus, output_dir: str) -> Output:
    """Publish counts, confusion matrices, classification reports and summaries comparing the three models."""
    evaluation = Evaluation.of(corpus)
    summary = evaluation.comparison()
    long_summary = summary.unpivot(
        "model", [*metrics.SUMMARY_METRICS, "cv_mean", "cv_std"], "metric", "value"
    )
    output = Output(corpus.spark, output_dir).publish(
        {
            "corpus_counts": summaries.compute_corpus_counts(evaluation.scores),
            "label_counts": summaries.compute_label_distribution(corpus.reviews),
            "confusion_matrices": metrics.confusion_matrix(evaluation.tallies),
            "class_reports": metrics.classification_report(evaluation.tallies),
            "fold_accuracies": evaluation.folds,
            "model_summary": summary,
            "model_metrics": long_summary.where(col("value").isNotNull()),
        }
    )
    counts = output.read("corpus_counts").first()
    label_counts = {
        row.true_label: row.n for row in output.read("label_counts").collect()
    }
    log.info(
        "evaluated %d reviews of %d restaurants; labels: %s",
        counts.n,
        counts.restaurants,
        label_counts,
    )
    return output


@self_cleaning
def export_reports(
    corpus: Corpus, output_dir: str, file_format: str = "parquet"
) -> Output:
    """Publish one dataset per standard chart, and `report_index`, a manifest of the datasets written."""
    require_format(file_format)
    spark = corpus.spark
    reports = _build_chart_tables(corpus)
    output = Output(spark, output_dir)
    with output.update() as update:

        def write_report(numbered_title: tuple[int, str]) -> tuple:
            report_no, title = numbered_title
            dataset = f"{report_no:02d}_{title}"
            written = update.replace(dataset, reports[title], file_format)
            reviews_per_row = next(
                (col(name) for name in ("n", "n_test") if name in written.columns),
                lit(1),
            )
            row_count, n_total = written.agg(count("*"), F.sum(reviews_per_row)).first()
            return report_no, dataset, row_count, n_total or 0

        rows = map_concurrently(spark, write_report, enumerate(reports, start=1))
        index = create_local_df(
            spark,
            rows,
            "report_no int, dataset string, row_count bigint, n_total bigint",
        )
        update.replace("report_index", index, file_format)
    return output


def _build_chart_tables(corpus: Corpus) -> dict[str, DataFrame]:
    evaluation = Evaluation.of(corpus)
    label_distribution = summaries.compute_label_distribution(corpus.reviews)
    return {
        "label_counts": label_distribution.drop("percent"),
        "restaurant_labels": summaries.count_labels_by_restaurant(
            corpus.reviews, corpus.name_rules
        ),
        "restaurant_ratings": summaries.rank_by_mean_rating(
            corpus.reviews, corpus.name_rules
        ),
        "valence_confusion": evaluation.confusion("valence").drop("support"),
        "polarity_confusion": evaluation.confusion("polarity").drop("support"),
        "classifier_confusion": evaluation.confusion("classifier").drop("model"),
        "model_measures": evaluation.comparison(),
        "valence_histogram": summaries.build_score_histogram(evaluation.scores),
        "polarity_points": summaries.get_scatter_points(evaluation.scores),
        "fold_accuracies": evaluation.folds,
        "label_shares": label_distribution,
    }
