"""Incrementally refresh the three-model rankings from review edits and the review feed, without retraining."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from platewise.corpus import Corpus, self_cleaning
from platewise.jobs.annotation import train_and_predict
from platewise.jobs.loading import QUARANTINE
from platewise.jobs.pinning import pin_word_lists
from platewise.jobs.training import fit_on_all, load_classifier, build_model_tables
from platewise.operators import edits
from platewise.operators.labelling import with_true_label
from platewise.operators.mentions import explode_foods
from platewise.operators.ranking import blended_ranking
from platewise.operators.scorecards import (
    SCORECARD_KEY,
    build_classified_scorecards,
    aggregate_classified_totals,
    filter_has_restaurant,
)
from platewise.placement import map_concurrently, materialize, repartition_if_small
from platewise.sources import feed
from platewise.sources.lexicons import CLEANING_LISTS, DICTIONARY, SCORING_LISTS
from platewise.sources.outputs import Output

JUDGED = "judged_reviews"
TOTALS = "ranking_totals"
FIRST_RANKING = "first_ranking"
RANKING = "ranking"
# Feed reviews are keyed by line id, which can collide with the id of an unrelated review.
REVIEW_KEY = ["review_id", "from_feed"]
_METRIC_COLUMNS = [
    "reviews_found",
    "feed_reviews",
    "avg_rating",
    "valence_avg",
    "polarity_avg",
    "classifier_pos",
]


@self_cleaning
def refresh_rankings(corpus: Corpus, output_dir: str) -> Output:
    """Upsert edits and feed lines into `judged_reviews` and publish `ranking`, joined to the initial ranking.

    The first run also trains on all labelled reviews and saves the model and `first_ranking`. Later runs score only
    new and changed reviews and apply the deltas to the stored totals. Invalid lines are written to `quarantine`.
    The job is idempotent: edits and lines that were already processed have no effect.
    """
    output = Output(corpus.spark, output_dir)
    corpus.prepare("tagger", "cleaner", "valence", "polarity")
    pin_word_lists(corpus, output, JUDGED, *CLEANING_LISTS, *SCORING_LISTS, DICTIONARY)
    if FIRST_RANKING not in output:
        _initialize_tables(corpus, output)

    def read_stored_reviews(ids: DataFrame) -> DataFrame:
        return output.read(JUDGED, ids).where("NOT from_feed")

    changes, replaced = edits.resolve_edits(
        read_stored_reviews, corpus.table("review_edits")
    )
    new_lines = materialize(
        _filter_new_lines(feed.parse_feed(corpus.table("review_feed")), output)
    )
    feed_reviews = edits.to_stored_reviews(
        feed.get_accepted_reviews(new_lines)
        .withColumnRenamed("line_id", "review_id")
        .drop("received_at")
    )
    incoming = changes.withColumn("from_feed", lit(False)).unionByName(
        feed_reviews.withColumn("from_feed", lit(True))
    )
    cleaned = corpus.cleaner.clean(
        with_true_label(repartition_if_small(incoming, "review_id"))
    )
    scored = materialize(
        load_classifier(output)
        .classify(_enrich_reviews(corpus, cleaned))
        .select(*replaced.columns)
    )
    totals = edits.update_totals(
        output.fetcher(TOTALS),
        SCORECARD_KEY,
        _aggregate_totals(scored),
        _aggregate_totals(replaced),
    )
    with output.update() as update:
        update.upsert(JUDGED, scored, REVIEW_KEY)
        update.upsert(TOTALS, totals, SCORECARD_KEY, keep="reviews_found > 0")
        update.append(QUARANTINE, feed.get_quarantined_lines(new_lines))

    initial_ranking = output.read(FIRST_RANKING).selectExpr(
        *SCORECARD_KEY, "rank AS previous_rank", "combined_score AS previous_score"
    )
    return output.publish(
        {
            RANKING: _build_ranking(output.read(TOTALS)).join(
                initial_ranking, SCORECARD_KEY, "left"
            )
        }
    )


def _initialize_tables(corpus: Corpus, output: Output) -> None:
    scored, classifier = train_and_predict(
        corpus.carrying(lambda reviews: _enrich_reviews(corpus, reviews)), fit_on_all
    )
    with output.update() as update:
        stored = update.upsert(
            JUDGED,
            edits.to_stored_reviews(scored).withColumn("from_feed", lit(False)),
            REVIEW_KEY,
        )
        totals = update.upsert(TOTALS, _aggregate_totals(stored), SCORECARD_KEY)
        tables = build_model_tables(corpus, classifier) | {
            FIRST_RANKING: _build_ranking(totals)
        }
        map_concurrently(
            corpus.spark, lambda name: update.replace(name, tables[name]), tables
        )


def _filter_new_lines(lines: DataFrame, output: Output) -> DataFrame:
    if QUARANTINE not in output:
        return lines
    accepted_ids = (
        output.read(JUDGED).where("from_feed").select(col("review_id").alias("line_id"))
    )
    return lines.join(
        accepted_ids.union(output.read(QUARANTINE).select("line_id")),
        "line_id",
        "left_anti",
    )


def _enrich_reviews(corpus: Corpus, reviews: DataFrame) -> DataFrame:
    return corpus.score(corpus.tagger.with_foods(reviews))


def _aggregate_totals(scored: DataFrame) -> DataFrame:
    return aggregate_classified_totals(
        explode_foods(filter_has_restaurant(edits.filter_not_deleted(scored))),
        count_if("from_feed").alias("feed_reviews"),
    )


def _build_ranking(totals: DataFrame) -> DataFrame:
    return blended_ranking(build_classified_scorecards(totals, "feed_reviews")).select(
        *SCORECARD_KEY, "rank", *_METRIC_COLUMNS, "combined_score"
    )
