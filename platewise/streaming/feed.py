"""Streaming jobs for the raw feed of newly collected reviews."""

from pyspark.sql import DataFrame

from platewise.corpus import Corpus
from platewise.jobs.loading import store_lines
from platewise.jobs.pinning import pin_word_lists
from platewise.jobs.training import WEIGHTS, load_classifier, train_on_all
from platewise.operators.classifier import PROBABILITY_COLUMNS
from platewise.operators.edits import update_totals
from platewise.placement import materialize
from platewise.sources import feed
from platewise.sources.lexicons import CLEANING_LISTS
from platewise.sources.outputs import Output, Update
from platewise.streaming import runner
from platewise.streaming.runner import TriggerConfig, read_input_stream

INTAKE = "daily_intake"
PREDICTIONS = "predictions"


def ingest(
    corpus: Corpus, output_dir: str, pace: TriggerConfig = TriggerConfig()
) -> Output:
    """Append each line exactly once to `feed_reviews` or `quarantine`, and update the counts in `daily_intake`."""
    output = Output(corpus.spark, output_dir)
    key = ["received_day", "status"]

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        lines = materialize(batch_df)
        store_lines(update, lines)
        counts = feed.count_daily_intake(lines)
        if INTAKE in output:
            counts = update_totals(output.fetcher(INTAKE), key, counts)
        update.upsert(INTAKE, counts, key)

    return runner.run(
        "ingest",
        feed.parse_feed(read_input_stream(corpus, "review_feed", pace)),
        write_batch,
        output,
        pace,
    )


def classify(
    corpus: Corpus, output_dir: str, pace: TriggerConfig = TriggerConfig()
) -> Output:
    """Append the saved classifier's prediction for each valid line to `predictions`.

    If the output folder has no classifier yet, one is first trained on all labelled stored reviews.
    """
    output = Output(corpus.spark, output_dir)
    pin_word_lists(corpus, output, PREDICTIONS, *CLEANING_LISTS)
    if WEIGHTS not in output:
        output = train_on_all(corpus, output_dir)
    reviews = feed.get_accepted_reviews(
        feed.parse_feed(read_input_stream(corpus, "review_feed", pace))
    )
    predictions = load_classifier(output).classify(corpus.cleaner.clean(reviews))
    return runner.append(
        PREDICTIONS,
        predictions.select("line_id", "classifier_label", *PROBABILITY_COLUMNS),
        output,
        pace,
    )
