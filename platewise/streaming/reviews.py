"""Streaming jobs for incoming reviews and review edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from platewise.corpus import Corpus
from platewise.functions.labels import label_counts
from platewise.functions.times import utc_day
from platewise.jobs.pinning import pin_word_lists
from platewise.operators import edits
from platewise.operators.labelling import filter_labelled, with_true_label
from platewise.operators.lexicon_checks import LEXICON_MODELS
from platewise.operators.mentions import explode_foods
from platewise.operators.ranking import get_top_ranked
from platewise.operators.scorecards import (
    SCORECARD_KEY,
    filter_has_restaurant,
    compute_valence_scores,
)
from platewise.placement import leaves_cores_idle, materialize
from platewise.sources.lexicons import (
    CLEANING_LISTS,
    DICTIONARY,
    SCORING_LISTS,
    VALENCE_LISTS,
)
from platewise.sources.outputs import Output, Update
from platewise.sources.tables import estimate_tasks_per_batch
from platewise.streaming import runner
from platewise.streaming.runner import TriggerConfig, read_input_stream

SCORED = "scored_reviews"
ACCURACY = "daily_accuracy"
RATINGS = "review_ratings"
FIGURES = "restaurant_ratings"
LEADERBOARD = "leaderboard"
MARKS = "valence_marks"


def annotate(
    corpus: Corpus, output_dir: str, pace: TriggerConfig = TriggerConfig()
) -> Output:
    """Append each review to `scored_reviews` with its star label, cleaned text and lexicon scores."""
    corpus.prepare("cleaner", "valence", "polarity")
    output = Output(corpus.spark, output_dir)
    pin_word_lists(corpus, output, SCORED, *CLEANING_LISTS, *SCORING_LISTS)
    return runner.append(
        SCORED,
        corpus.score(corpus.cleaner.clean(_read_text_stream(corpus, pace))),
        output,
        pace,
    )


def daily_accuracy(
    corpus: Corpus, output_dir: str, pace: TriggerConfig = TriggerConfig()
) -> Output:
    """Maintain `daily_accuracy`: each lexicon model's accuracy against the star labels, by UTC posting date."""
    output = Output(corpus.spark, output_dir)
    pin_word_lists(corpus, output, ACCURACY, *SCORING_LISTS)
    dated_reviews = filter_labelled(_read_text_stream(corpus, pace)).where(
        col("posted_at").isNotNull()
    )
    label_matches = corpus.score(dated_reviews).select(
        utc_day(col("posted_at")).alias("posted_day"),
        *(
            (col(f"{model}_label") == col("true_label")).alias(model)
            for model in LEXICON_MODELS
        ),
    )
    totals = (
        label_matches.unpivot("posted_day", LEXICON_MODELS, "model", "is_correct")
        .groupBy("posted_day", "model")
        .agg(count("*").alias("n"), count_if("is_correct").alias("correct"))
    )

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        update.upsert(
            ACCURACY,
            batch_df.withColumn("accuracy", col("correct") / col("n")),
            ["posted_day", "model"],
        )

    return runner.run(ACCURACY, totals, write_batch, output, pace, mode="update")


def leaderboard(
    corpus: Corpus,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    places: int = 3,
) -> Output:
    """Maintain `leaderboard`: the top restaurants for each dish by valence score.

    All scores are stored in `valence_marks`, so a restaurant that drops out can re-enter. They are read only for
    dishes where a ranked restaurant's score decreased; otherwise only a restaurant with new reviews can move up.
    """
    output = Output(corpus.spark, output_dir)
    corpus.prepare("tagger", "valence")
    pin_word_lists(corpus, output, LEADERBOARD, *VALENCE_LISTS, DICTIONARY)
    tagged_reviews = corpus.tagger.mentioning(
        filter_has_restaurant(_read_text_stream(corpus, pace))
    )
    scores = compute_valence_scores(
        explode_foods(corpus.valence.score(tagged_reviews))
    ).select(*SCORECARD_KEY, "reviews_found", "score")

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        candidates = changes = materialize(batch_df)
        if LEADERBOARD in output:
            previous_top = output.read(LEADERBOARD).select(*changes.columns)
            foods_to_reload = (
                previous_top.join(
                    changes.withColumnRenamed("score", "now"), SCORECARD_KEY
                )
                .where("now < score")
                .select("food")
            )
            previous_scores = previous_top.join(
                foods_to_reload, "food", "left_anti"
            ).unionByName(output.read(MARKS, keys=foods_to_reload))
            candidates = changes.unionByName(
                previous_scores.join(changes, SCORECARD_KEY, "left_anti")
            )
        top_ranked = get_top_ranked(candidates, "score", places)
        update.replace(
            LEADERBOARD,
            top_ranked.select("food", "rank", "restaurant", "reviews_found", "score"),
        )
        update.upsert(MARKS, changes, SCORECARD_KEY)

    return runner.run(LEADERBOARD, scores, write_batch, output, pace, mode="update")


def edited_ratings(
    corpus: Corpus, output_dir: str, pace: TriggerConfig = TriggerConfig()
) -> Output:
    """Initialize `restaurant_ratings` from the stored reviews and update it incrementally as edits arrive.

    `review_ratings` stores each review's contribution to the totals, so that an edit can retract it exactly.
    """
    output = Output(corpus.spark, output_dir)
    if RATINGS not in output:
        ratings = edits.to_stored_reviews(
            corpus.table("reviews").drop("review", "posted_at")
        )
        with output.update() as update:
            update.upsert(
                RATINGS, ratings.repartitionByRange("review_id"), ["review_id"]
            )
            update.upsert(
                FIGURES,
                _with_avg_rating(_aggregate_rating_totals(ratings)),
                ["restaurant"],
            )

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        changes, replaced = edits.resolve_edits(output.fetcher(RATINGS), batch_df)
        added = _aggregate_rating_totals(changes)
        removed = _aggregate_rating_totals(replaced)
        totals = edits.update_totals(
            output.fetcher(FIGURES), ["restaurant"], added, removed
        )
        update.upsert(RATINGS, changes.select(*replaced.columns), ["review_id"])
        update.upsert(FIGURES, _with_avg_rating(totals), ["restaurant"], keep="n > 0")

    return runner.run(
        FIGURES,
        read_input_stream(corpus, "review_edits", pace).drop("review", "posted_at"),
        write_batch,
        output,
        pace,
    )


def _read_text_stream(corpus: Corpus, pace: TriggerConfig) -> DataFrame:
    """Stream reviews with star labels. Repartition only small batches, where a shuffle is cheaper than idle cores."""
    spark = corpus.spark
    reviews = with_true_label(read_input_stream(corpus, "reviews", pace))
    if leaves_cores_idle(
        spark,
        estimate_tasks_per_batch(spark, corpus.folder, "reviews", pace.files_per_batch),
    ):
        return reviews.repartition(spark.sparkContext.defaultParallelism, "review_id")
    return reviews


def _aggregate_rating_totals(stored_reviews: DataFrame) -> DataFrame:
    by_restaurant = with_true_label(
        filter_has_restaurant(edits.filter_not_deleted(stored_reviews))
    ).groupBy("restaurant")
    rating_sum = F.sum(coalesce("rating", lit(0))).alias("rating_sum")
    return by_restaurant.agg(
        count("*").alias("n"), *label_counts(col("true_label")), rating_sum
    )


def _with_avg_rating(totals: DataFrame) -> DataFrame:
    rated_count = col("negative") + col("neutral") + col("positive")
    return totals.withColumn("avg_rating", try_divide("rating_sum", rated_count))
