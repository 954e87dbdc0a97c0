"""Incrementally apply review edits to stored reviews and scorecards. Both jobs write only what changed."""

import logging

from pyspark.sql import DataFrame

from platewise.corpus import Corpus, self_cleaning
from platewise.jobs.pinning import pin_word_lists
from platewise.operators import edits
from platewise.operators.mentions import explode_foods
from platewise.operators.scorecards import (
    SCORECARD_KEY,
    filter_has_restaurant,
    aggregate_scorecard_totals,
    build_scorecards,
)
from platewise.placement import materialize, repartition_if_small
from platewise.sources.lexicons import DICTIONARY, SCORING_LISTS
from platewise.sources.outputs import Output

log = logging.getLogger(__name__)

MERGED = "merged_reviews"
SCORES = "review_scores"
SCORECARDS = "scorecards"
# Stored with each scorecard so that its averages can be updated without rereading unchanged reviews.
RUNNING_SUMS = ("rated", "rating_sum", "valence_sum", "polarity_sum")


@self_cleaning
def merge_edits(corpus: Corpus, output_dir: str) -> Output:
    """Upsert edits into `merged_reviews`, initialized from the reviews, and write change counts to `merge_counts`."""
    output = Output(corpus.spark, output_dir)
    if MERGED not in output:
        with output.update() as update:
            update.upsert(
                MERGED, edits.to_stored_reviews(corpus.table("reviews")), ["review_id"]
            )

    changes, replaced = edits.resolve_edits(
        output.fetcher(MERGED), corpus.table("review_edits")
    )
    with output.update() as update:
        update.upsert(MERGED, changes.select(*replaced.columns), ["review_id"])
        counts = update.replace(
            "merge_counts", edits.count_changes(changes, replaced)
        ).first()
    log.info("inserted %d, replaced %d and deleted %d reviews", *counts)
    return output


@self_cleaning
def refresh_scorecards(corpus: Corpus, output_dir: str) -> Output:
    """Apply edits to `review_scores` and `scorecards`, building both from the reviews first if they are missing.

    Only edited reviews are rescored. Their old scores are subtracted from the scorecards and the new ones added.
    """
    corpus.prepare("valence", "polarity", "tagger")
    output = Output(corpus.spark, output_dir)
    pin_word_lists(corpus, output, SCORES, *SCORING_LISTS, DICTIONARY)
    if SCORES not in output:
        with output.update() as update:
            scores = update.upsert(
                SCORES,
                _score_reviews(corpus, edits.to_stored_reviews(corpus.texts)),
                ["review_id"],
            )
            update.upsert(
                SCORECARDS,
                build_scorecards(_aggregate_totals(scores), *RUNNING_SUMS),
                SCORECARD_KEY,
            )

    changes, replaced = edits.resolve_edits(
        output.fetcher(SCORES), corpus.table("review_edits")
    )
    rescored = materialize(
        _score_reviews(corpus, repartition_if_small(changes, "review_id")).select(
            *replaced.columns
        )
    )
    totals = edits.update_totals(
        output.fetcher(SCORECARDS),
        SCORECARD_KEY,
        _aggregate_totals(rescored),
        _aggregate_totals(replaced),
    )
    with output.update() as update:
        update.upsert(SCORES, rescored, ["review_id"])
        update.upsert(
            SCORECARDS,
            build_scorecards(totals, *RUNNING_SUMS),
            SCORECARD_KEY,
            keep="reviews_found > 0",
        )
    return output


def _score_reviews(corpus: Corpus, reviews: DataFrame) -> DataFrame:
    return corpus.score(corpus.tagger.with_foods(reviews)).drop(
        "review", "posted_at", "true_label"
    )


def _aggregate_totals(scores: DataFrame) -> DataFrame:
    return aggregate_scorecard_totals(
        explode_foods(filter_has_restaurant(edits.filter_not_deleted(scores)))
    )
