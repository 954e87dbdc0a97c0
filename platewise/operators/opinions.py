"""Extract the positive and negative opinion words used for each dish."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, when

from platewise.functions.labels import NEGATIVE, POSITIVE, polarity_label
from platewise.operators.mentions import FoodTagger, explode_foods
from platewise.operators.ordering import top_per_group
from platewise.operators.polarity import PolarityModel
from platewise.operators.scorecards import SCORECARD_KEY, explode_restaurant_sentences

PRAISE, COMPLAINT = "praise", "complaint"


def get_top_opinions(
    reviews: DataFrame, tagger: FoodTagger, model: PolarityModel, top_n: int = 3
) -> DataFrame:
    """Return the most frequent opinions per dish, restaurant and `side`, each with its first review ID.

    An opinion is the last word of a phrase, prefixed with "not" if negated, and is attributed to every dish in the
    same sentence. Neutral phrases and phrases ending in a modifier are excluded. `n` counts distinct reviews;
    ties are broken by opinion in ascending order.
    """
    phrases = model.last_words(
        tagger.mentioning(explode_restaurant_sentences(reviews), "sentence"), "sentence"
    )
    label = polarity_label(col("polarity"))
    opinions = phrases.where(~col("is_modifier")).select(
        "review_id",
        "restaurant",
        "foods",
        when(label == POSITIVE, PRAISE)
        .when(label == NEGATIVE, COMPLAINT)
        .alias("side"),
        concat_ws(" ", when(col("negated"), "not"), "word").alias("opinion"),
    )
    counts = (
        explode_foods(opinions.where(col("side").isNotNull()))
        .distinct()
        .groupBy(*SCORECARD_KEY, "side", "opinion")
        .agg(count("*").alias("n"), F.min("review_id").alias("first_review_id"))
    )
    top_opinions = top_per_group(
        counts, [*SCORECARD_KEY, "side"], [desc("n"), "opinion"], top_n, "position"
    )
    return top_opinions.select(
        *SCORECARD_KEY, "side", "position", "opinion", "n", "first_review_id"
    )
