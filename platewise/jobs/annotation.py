"""Annotate reviews with their rating-derived label, cleaned text and predictions from all three models."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from platewise.corpus import Corpus, Enricher, self_cleaning
from platewise.jobs.training import fit_on_split, build_model_tables
from platewise.operators.classifier import Classifier, with_prediction
from platewise.operators.mentions import replace_review_with_snippet
from platewise.placement import create_local_df
from platewise.sources.lexicons import CLEANING_LISTS, SCORING_LISTS
from platewise.sources.outputs import Output

log = logging.getLogger(__name__)

ANNOTATED = "annotated_reviews"
SETTINGS = "annotation_settings"
# Annotation columns that do not require a trained classifier.
TEXT_COLUMNS = (
    "true_label",
    "clean_review",
    "valence_score",
    "valence_label",
    "polarity",
    "subjectivity",
    "polarity_label",
)

Trainer = Callable[[Corpus], Classifier]


@self_cleaning
def annotate(corpus: Corpus, output_dir: str) -> Output:
    """Publish `annotated_reviews`, one row per review with its raw text, and the classifier that labelled it.

    Each text is read once into a single intermediate table, and the classifier is applied when the output is written.
    """
    corpus = corpus.carrying(corpus.score)
    predictions, classifier = train_and_predict(corpus)
    tables = {
        ANNOTATED: predictions.withColumn("split", corpus.split),
        SETTINGS: create_local_df(
            corpus.spark, _settings(corpus).items(), "setting string, value string"
        ),
    }
    return Output(corpus.spark, output_dir).publish(
        tables | build_model_tables(corpus, classifier)
    )


def get_or_create_annotations(corpus: Corpus, output_dir: str) -> Output:
    """Return the output containing the annotated table, creating the table only if it is missing.

    An existing table is reused even if it was built from different inputs or settings, but a warning is logged.
    """
    output = Output(corpus.spark, output_dir)
    if ANNOTATED not in output:
        return annotate(corpus, output_dir)
    if changed := _find_changed_settings(corpus, output):
        log.warning(
            "%s was made with other %s; run annotate to renew it",
            ANNOTATED,
            ", ".join(changed),
        )
    return output


def _find_changed_settings(corpus: Corpus, output: Output) -> list[str]:
    """Return the names of the inputs and settings that differ from those used for the stored annotations."""
    stored = dict(output.read(SETTINGS).collect()) if SETTINGS in output else {}
    return [
        name for name, value in _settings(corpus).items() if stored.get(name) != value
    ]


def train_and_predict(
    corpus: Corpus, trainer: Trainer = fit_on_split
) -> tuple[DataFrame, Classifier]:
    """Train a classifier on the corpus and classify each review, keeping the columns added through `carrying`."""
    classifier = trainer(corpus)
    return classifier.classify(corpus.cleaned), classifier


def score_mentions(
    corpus: Corpus, tag_foods: Enricher, trainer: Trainer = fit_on_split
) -> DataFrame:
    """Return reviews that have a restaurant and `foods` from `tag_foods`, with all predictions and a snippet.

    Training uses the unfiltered corpus, but the lexicon models score only these reviews. Scoring runs in the
    classification pass rather than the tagging pass, so that neither pass needs a second Python worker.
    """
    is_relevant = col("restaurant").isNotNull() & (size("foods") > 0)

    def nullify_irrelevant_text(reviews: DataFrame) -> DataFrame:
        return reviews.withColumn("review", when(is_relevant, col("review")))

    corpus = corpus.tagged(tag_foods).carrying(nullify_irrelevant_text)
    margins = trainer(corpus).margins()
    scored = replace_review_with_snippet(
        corpus.score(corpus.cleaned.where(is_relevant).withColumn("_by_label", margins))
    )
    return with_prediction(scored, col("_by_label")).drop("_by_label")


def _settings(corpus: Corpus) -> dict[str, str]:
    inputs = {"reviews": corpus.fingerprint("reviews")} | corpus.digests(
        *CLEANING_LISTS, *SCORING_LISTS
    )
    return inputs | {"seed": str(corpus.seed), "max_terms": str(corpus.max_terms)}
