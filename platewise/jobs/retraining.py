"""Retrain the classifier and promote the candidate only if it outperforms the serving model on held-out reviews.

Every model is saved as a numbered version in its own output folder under `<output>/models`. The serving version's
tables are also stored in the top-level output folder, where `load_classifier` and the classification stream read them.
They are published atomically with the promotion decision, so an interrupted run leaves one complete serving version.
"""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc

from platewise.corpus import Corpus, self_cleaning
from platewise.functions.labels import label_id
from platewise.functions.times import timestamp_literal
from platewise.jobs.loading import quarantine_new_lines
from platewise.jobs.pinning import pin_word_lists
from platewise.jobs.training import (
    WEIGHTS,
    load_classifier,
    build_model_tables,
    train_on_all,
)
from platewise.operators import edits
from platewise.operators.classifier import PROBABILITY_COLUMNS, Classifier
from platewise.operators.labelling import filter_labelled, with_true_label
from platewise.placement import (
    map_concurrently,
    create_local_df,
    materialize,
    run_concurrently,
    repartition_if_small,
)
from platewise.sources import feed
from platewise.sources.lexicons import CLEANING_LISTS
from platewise.sources.outputs import Output

log = logging.getLogger(__name__)

CUT_OFF = datetime(2025, 1, 22, tzinfo=timezone.utc)
VERDICTS = "held_out_verdicts"
DECISIONS = "promotion_decisions"
ROLES = ("serving", "candidate")
_DECISION_SCHEMA = (
    "serving_version int, candidate_version int, n_train long, idf_sum double, n_test long, "
    "serving_accuracy double, candidate_accuracy double, promoted boolean"
)


@self_cleaning
def retrain(corpus: Corpus, output_dir: str, cut_off: datetime = CUT_OFF) -> Output:
    """Train a candidate on the edited reviews and the feed before `cut_off`, and evaluate it on the rest of the feed.

    The candidate is promoted only if its accuracy on the held-out rated lines is strictly higher than the serving
    model's. If the folder has no classifier yet, the initial serving model is trained on the stored reviews. Publishes
    both models' predictions to `held_out_verdicts`, appends a row to `promotion_decisions`, and writes invalid lines
    to `quarantine`. A timezone-naive `cut_off` is treated as UTC.
    """
    spark = corpus.spark
    output = Output(corpus.spark, output_dir)
    corpus.prepare("cleaner")
    pin_word_lists(corpus, output, DECISIONS, *CLEANING_LISTS)
    lines = materialize(feed.parse_feed(corpus.table("review_feed")))
    feed_reviews = feed.get_accepted_reviews(lines)
    is_before_cut_off = col("received_at") < timestamp_literal(cut_off)
    train_feed = (
        feed_reviews.where(is_before_cut_off)
        .withColumnRenamed("line_id", "review_id")
        .drop("received_at")
    )
    train_reviews = edits.apply_edits(
        corpus.table("reviews"), corpus.table("review_edits")
    ).unionByName(train_feed)

    versions = _resolve_versions(output)
    run_concurrently(
        spark,
        lambda: _save_serving(corpus, output, versions[0]),
        lambda: train_on_all(
            corpus.with_reviews(train_reviews), _version_dir(output, versions[1])
        ),
    )
    serving, candidate = models = map_concurrently(
        spark, lambda version: load_version(output, version), versions
    )
    held_out = corpus.cleaner.clean(
        filter_labelled(
            with_true_label(
                repartition_if_small(feed_reviews.where(~is_before_cut_off), "line_id")
            )
        )
    )

    with output.update() as update:
        predictions = update.replace(VERDICTS, _predict_with_models(held_out, models))
        is_correct = [col(f"{role}_label") == col("true_label") for role in ROLES]
        n_test, *correct_counts = predictions.agg(
            count("*"), *map(count_if, is_correct)
        ).first()
        accuracies = [
            n_correct / n_test if n_test else None for n_correct in correct_counts
        ]
        promoted = correct_counts[1] > correct_counts[0]
        idf_sum = float(sum(entry.idf for entry in candidate.vocabulary.entries))
        decision = (
            *versions,
            candidate.training_rows,
            idf_sum,
            n_test,
            *accuracies,
            promoted,
        )
        update.append(
            DECISIONS,
            create_local_df(spark, [decision], _DECISION_SCHEMA).withColumn(
                "cut_off", timestamp_literal(cut_off)
            ),
        )
        quarantine_new_lines(update, lines)
        if promoted or WEIGHTS not in output:
            tables = build_model_tables(corpus, candidate if promoted else serving)
            map_concurrently(
                spark, lambda name: update.replace(name, tables[name]), tables
            )
    log.info(
        "versions %s were right on %s of %d lines; version %d serves",
        versions,
        correct_counts,
        n_test,
        versions[promoted],
    )
    return output


def serving_version(output: Output) -> int:
    """Return the serving version number according to the latest promotion decision."""
    latest = output.read(DECISIONS).orderBy(desc("candidate_version")).first()
    return latest.candidate_version if latest.promoted else latest.serving_version


def load_version(output: Output, version: int) -> Classifier:
    """Load a saved model version, whether it is serving, was replaced or was never promoted."""
    return load_classifier(Output(output.spark, _version_dir(output, version)))


def _version_dir(output: Output, version: int) -> str:
    return output.folder / f"models/{version}"


def _resolve_versions(output: Output) -> tuple[int, int]:
    """Return the serving and next candidate version numbers. A model published by another job gets a new version."""
    if DECISIONS not in output:
        return 1, 2
    current_version, (max_version,) = (
        serving_version(output),
        output.read(DECISIONS).agg(F.max("candidate_version")).first(),
    )
    is_unchanged = (
        load_version(output, current_version).weights == load_classifier(output).weights
    )
    return (
        (current_version, max_version + 1)
        if is_unchanged
        else (max_version + 1, max_version + 2)
    )


def _save_serving(corpus: Corpus, output: Output, version: int) -> None:
    if WEIGHTS not in output:
        train_on_all(corpus, _version_dir(output, version))
    elif DECISIONS not in output or version != serving_version(output):
        Output(corpus.spark, _version_dir(output, version)).publish(
            build_model_tables(corpus, load_classifier(output))
        )


def _predict_with_models(df: DataFrame, models: list[Classifier]) -> DataFrame:
    """Compute each model's predicted label and its probability for the true label in a single pass."""
    for role, model in zip(ROLES, models):
        true_label_prob = array(*PROBABILITY_COLUMNS)[label_id(col("true_label"))]
        df = model.classify(df).withColumns(
            {f"{role}_label": col("classifier_label"), f"{role}_p": true_label_prob}
        )
    return df.select(
        "line_id",
        "true_label",
        *(f"{role}_{suffix}" for suffix in ("label", "p") for role in ROLES),
    )
