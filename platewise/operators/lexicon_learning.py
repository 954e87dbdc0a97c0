"""Learning word valences from the star labels of reviews."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    lower,
    size,
    transform,
)

from platewise.functions.arrays import eval_once
from platewise.functions.batches import TokenBatch, field, structs
from platewise.functions.labels import label_id
from platewise.functions.text import pieces
from platewise.operators.ridge import fit_ridge
from platewise.operators.valence import ValenceModel, contributions
from platewise.placement import collect_word_list, materialize

MAX_VALENCE = 4.0
MIN_REVIEWS = 5
PENALTY = 10.0
DECIMALS = 4


def learn_valences(
    training: DataFrame,
    stop_words: DataFrame,
    rule_words: DataFrame,
    min_reviews: int = MIN_REVIEWS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return the learned `valence` and review count `n` of each `word` in at least `min_reviews` labelled reviews.

    The valence model is first run with every valence set to 1, so negation and boosting apply as they do in
    scoring. The contributions, divided by the square root of their count in the review, are the features of a ridge
    regression on star labels encoded as -4, 0 and 4. Stop words, rule words and negations are excluded.
    """
    spark = training.sparkSession
    review_words = training.select(
        explode(array_distinct(transform(pieces(col("review")), lower))).alias("word")
    )
    frequent = (
        review_words.groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_reviews)
    )
    excluded = stop_words.select("word").union(rule_words.select("word"))
    eligible = frequent.where(~col("word").contains("n't")).join(
        excluded, "word", "left_anti"
    )
    # Like any lexicon, the result must fit in memory on a single machine.
    words = collect_word_list(materialize(eligible)).sort_by("word")

    def create_words_df(name: str, values: np.ndarray) -> DataFrame:
        return spark.createDataFrame(words.append_column(name, pa.array(values)))

    def extract_features(tokens: TokenBatch, entries: pa.Array) -> pa.Array:
        positions, values = contributions(tokens, entries)
        word_ids = field(entries, "number", 0)[tokens.which[positions]]
        norms = np.sqrt(tokens.sums(positions))[tokens.row[positions]]
        return structs(
            indices=tokens.lists(positions, word_ids),
            values=tokens.lists(positions, values / norms),
        )

    indexed_words = create_words_df(
        "number", np.arange(len(words), dtype=np.int32)
    ).drop("n")
    model = ValenceModel(
        indexed_words.withColumn("valence", lit(1.0)), rule_words, indexed_words
    )
    features = training.withColumn(
        "found",
        eval_once(
            model.apply(extract_features, "indices array<int>, values array<double>")
        ),
    )
    target = (MAX_VALENCE * (label_id(col("true_label")) - 1)).alias("target")
    examples = features.select(target, "found.*").where(size("indices") > 0)
    weights = fit_ridge(examples, len(words), penalty)
    return create_words_df(
        "valence", weights.clip(-MAX_VALENCE, MAX_VALENCE).round(DECIMALS)
    )
