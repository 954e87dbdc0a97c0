"""Monitor daily data drift between incoming reviews and the baseline the models were built for."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platewise.corpus import Corpus, self_cleaning
from platewise.functions.times import utc_day
from platewise.jobs.loading import quarantine_new_lines
from platewise.jobs.pinning import pin_word_lists
from platewise.operators.drift import count_categories, compute_js_divergence
from platewise.operators.features import Vocabulary
from platewise.operators.labelling import with_true_label
from platewise.placement import materialize, run_concurrently, repartition_if_small
from platewise.sources import feed
from platewise.sources.lexicons import CLEANING_LISTS, DICTIONARY, SCORING_LISTS
from platewise.sources.outputs import Output

BASELINE = "baseline_counts"
BASELINE_VOCABULARY = "baseline_vocabulary"
DRIFT = "feed_drift"
DAY = "received_day"


@self_cleaning
def monitor_drift(corpus: Corpus, output_dir: str, since: date | None = None) -> Output:
    """Publish `feed_drift`, the feed's daily drift from the stored reviews in ratings, sentiment, dishes and terms.

    The first run stores the baseline counts and vocabulary, so later runs do not read the stored reviews. All UTC days
    in the feed are processed, or only those on or after `since`. Rows for reprocessed days are overwritten, and other
    days are preserved. Invalid lines are appended to `quarantine`.
    """
    corpus.prepare("tagger", "cleaner", "valence", "polarity")
    output = Output(corpus.spark, output_dir)
    pin_word_lists(
        corpus, output, BASELINE, *CLEANING_LISTS, *SCORING_LISTS, DICTIONARY
    )
    day = utc_day(col("received_at"))
    raw_feed = corpus.table("review_feed")
    lines = materialize(
        feed.parse_feed(raw_feed.where(day >= since) if since else raw_feed)
    )
    if BASELINE not in output:
        output = _store_baseline(corpus, output_dir)

    feed_reviews = with_true_label(
        repartition_if_small(feed.get_accepted_reviews(lines), "line_id")
    ).withColumn(DAY, day)
    vocabulary = Vocabulary.from_table(output.read(BASELINE_VOCABULARY))
    daily_counts = materialize(
        count_categories(
            _enrich_reviews(corpus, corpus.cleaner.clean(feed_reviews)), vocabulary, DAY
        )
    )
    drift = compute_js_divergence(output.read(BASELINE), daily_counts, DAY)
    if DRIFT in output:
        drift = drift.unionByName(
            output.read(DRIFT).join(
                lines.select(day.alias(DAY)).distinct(), DAY, "left_anti"
            )
        )
    with output.update() as update:
        run_concurrently(
            corpus.spark,
            lambda: update.replace(DRIFT, drift),
            lambda: quarantine_new_lines(update, lines),
        )
    return output


@self_cleaning
def _store_baseline(corpus: Corpus, output_dir: str) -> Output:
    baseline = corpus.carrying(
        lambda reviews: _enrich_reviews(corpus, reviews).drop(
            "review", "restaurant", "posted_at"
        )
    )
    return Output(corpus.spark, output_dir).publish(
        {
            BASELINE: count_categories(baseline.cleaned, baseline.vocabulary),
            BASELINE_VOCABULARY: baseline.vocabulary.to_table(corpus.spark),
        }
    )


def _enrich_reviews(corpus: Corpus, reviews: DataFrame) -> DataFrame:
    return corpus.score(corpus.tagger.with_foods(reviews))
