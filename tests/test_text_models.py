"""Test tokenization, cleaning and both lexicon models on known examples and fuzzed texts."""

import random
import time

import pytest
from pyspark.sql.functions import col, lower, sort_array

from platewise.corpus import Corpus
from platewise.functions import text
from platewise.operators.features import count_terms_per_review
from platewise.operators.mentions import FoodTagger
from platewise.operators.term_search import match_whole_words_by_join
from platewise.operators.valence import PhraseValenceModel
from platewise.placement import BROADCAST_SETTING, create_local_df
from platewise.sources.starter_lists import load_starter_list
from tests import brute_force
from tests.samples import WORD_LISTS
from tests.support import assert_same_rows, get_physical_plan, collect_rows, table

LEXICON = dict(WORD_LISTS["valence_lexicon"])
ROLES = dict(WORD_LISTS["rule_words"])
# Synthetic fragments used to generate fuzzed texts.
TEXT_FRAGMENTS = [
    *"good GOOD bad Great meh no NO super yet but not never very VERY so slightly SLIGHTLY fine the dishes".split(),
    *"its as geeses soigné rip-off :) :D 👍 pie ale kale 饺子 b.l.t. n't 's 'll N'T won't İ ß Σ 𝐚 7 a".split(),
    *"!?.,-'/’(\"́",
    "pot pie",
]
SEPARATORS = [" "] * 8 + ["", "", "", "\n", " ", "　", "\x1c"]


@pytest.fixture(scope="module")
def garbled():
    rng = random.Random(7)
    texts = [
        "".join(
            rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS)
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(3000)
    ]
    return list(
        enumerate([None, "", " ", *texts, *(review.upper() for review in texts[:200])])
    )


@pytest.fixture(params=["broadcast", "joined"])
def corpus(request, spark, sample_dir, settings):
    """Yield the sample corpus with the default or a very low broadcast limit. Results must be the same for both."""
    with settings({BROADCAST_SETTING: 2} if request.param == "joined" else {}):
        yield Corpus(spark, sample_dir)


def reviews(spark, rows):
    return create_local_df(spark, rows, "review_id bigint, review string")


def collect_results_by_text(spark, transform, texts, *columns):
    result_df = transform(reviews(spark, enumerate(texts))).select("review", *columns)
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in collect_rows(result_df)
    }


def test_tokenize_on_known_examples(spark):
    expected = {
        "Won't": ["wo", "n't"],
        "Top-notch, and/or 4.5.": ["top-notch", ",", "and/or", "4.5", "."],
        "shouldn't've": ["shouldn't", "'ve"],
        "n't 's it’s": ["n't", "'", "s", "it", "’", "s"],
        "a--b": ["a", "-", "-", "b"],
    }
    assert (
        collect_results_by_text(
            spark, lambda df: df, expected, text.tokenize(col("review"))
        )
        == expected
    )


def test_tokenize_and_strip_on_fuzzed_texts(spark, garbled):
    result_df = reviews(spark, garbled).select(
        "review_id", text.tokenize(col("review")), text.strip(col("review"))
    )
    expected = [
        (
            i,
            brute_force.tokenize(review),
            review and review.strip(brute_force.WHITE_SPACE),
        )
        for i, review in garbled
    ]
    assert_same_rows(result_df, expected)


def test_cleaning_removes_stop_words_then_lemmatizes_once(spark, sample):
    expected = {
        "The dishes were top-notch, 10 dishes!": "dish dish",
        "its geeses": "it geese",
        "the": "",
        None: "",
    }
    assert (
        collect_results_by_text(spark, sample.cleaner.clean, expected, "clean_review")
        == expected
    )


def test_term_counts_on_fuzzed_texts(spark, corpus, garbled):
    stop_words = {word for (word,) in WORD_LISTS["stop_words"]}
    lemmas = dict(WORD_LISTS["lemmas"])
    expected = [
        (i, *entry)
        for i, review in garbled
        for entry in brute_force.terms(review, stop_words, lemmas).items()
    ]
    counts_df = count_terms_per_review(corpus.cleaner.clean(reviews(spark, garbled)))
    assert_same_rows(counts_df.select("review_id", "term", "n"), expected)


def test_valence_on_known_examples(spark, sample):
    expected = {
        "good": (0.4588, "Positive"),
        "very good": (0.5095, "Positive"),
        "not good": (-0.357, "Negative"),
        "not very good": (-0.4013, "Negative"),
        "GOOD food": (0.5766, "Positive"),
        "GOOD FOOD": (0.4588, "Positive"),
        "good!!": (0.555, "Positive"),
        "good but bad": (-0.4588, "Negative"),
        "good bad!!!": (0.0, "Neutral"),
        None: (0.0, "Neutral"),
    }
    assert (
        collect_results_by_text(
            spark, sample.valence.score, expected, "valence_score", "valence_label"
        )
        == expected
    )


def test_valence_on_fuzzed_texts(spark, corpus, garbled):
    reviews_df = reviews(spark, garbled)
    expected_words = [
        (i, *word)
        for i, review in garbled
        for word in brute_force.valence_words(review, LEXICON, ROLES)
    ]
    assert_same_rows(corpus.valence.explain(reviews_df).drop("review"), expected_words)
    expected_scores = [
        (i, brute_force.valence_score(review, LEXICON, ROLES)) for i, review in garbled
    ]
    assert_same_rows(
        corpus.valence.score(reviews_df).select("review_id", "valence_score"),
        expected_scores,
    )


def test_special_phrases(spark, sample, garbled):
    word_lists = sample.table("valence_lexicon"), sample.table("rule_words")
    model = PhraseValenceModel(*word_lists, load_starter_list(spark, "special_phrases"))
    expected = {
        "It is to die for.": 3.0,
        "doesn't cut the mustard": 2.0 * -0.74,
        "kind of good": 2.0 - 0.293,
        "kind offer": 1.7,
        "never so good": 2.0 * 1.5,
        "the least good": 2.0 * -0.74,
        "least salty good": 2.0,
        "At least good": 2.0,
    }
    assert collect_results_by_text(
        spark, model.explain, expected, "contribution"
    ) == pytest.approx(expected)
    expected = {
        "never so good": 0.6124,
        "not kind of good": -0.3101,
        "so fed up": 0.0,
        "never so salty good": 0.4588,
    }
    assert (
        collect_results_by_text(spark, model.score, expected, "valence_score")
        == expected
    )

    custom_model = PhraseValenceModel(*word_lists, sample.table("special_phrases"))
    expected = {"Off the charts!": 3.5, "far from good": -1.0, "to die for": -2.3}
    assert collect_results_by_text(
        spark, custom_model.explain, expected, "contribution"
    ) == pytest.approx(expected)

    no_phrases_df = reviews(spark, garbled).where(~lower("review").contains("never"))
    assert_same_rows(model.score(no_phrases_df), sample.valence.score(no_phrases_df))


def test_overlapping_phrases_use_leftmost_longest_match(spark, sample):
    phrases = [
        ("top 10", "idiom", 1.0),
        ("top 10 ever", "idiom", 3.0),
        ("ever so", "multiplier", 2.0),
        ("can't beat", "multiplier", 1.5),
        ("all but", "hedge", -1.0),
        ("great", "multiplier", -1.0),
    ]
    word_lists = (
        sample.table("valence_lexicon"),
        sample.table("rule_words"),
        table(spark, "special_phrases", phrases),
    )
    expected = {
        "top": [],
        "10 ever so good": [4.0],
        "top 10. Ever so good": [3.0, 2.0 + 0.293],
        "the TOP 10": [1.0],
        "TOP 10 GOOD": [1.0, 2.733],
        "it's ALL BUT good": [2.0 - 1.0 + 0.733],
        "CAN'T BEAT good": [3.0],
        "can't beat the good": [2.0],
        "great bad": [2.0],
        None: [],
    }
    actual = collect_results_by_text(
        spark,
        PhraseValenceModel(*word_lists).with_words,
        expected,
        "words.contribution",
    )
    assert actual == {
        review: pytest.approx(contributions)
        for review, contributions in expected.items()
    }


def test_polarity_on_known_examples(spark, sample):
    expected = {
        "good": (0.6, 0.5, "Positive"),
        "very good": (0.9, 0.75, "Positive"),
        "not a good": (-0.3, 0.5, "Negative"),
        "not very good": (-0.2, 0.333333333, "Negative"),
        "good!": (0.75, 0.5, "Positive"),
        "good and bad": (0.1, 0.6, "Positive"),
        "fine": (0.05, 1.0, "Neutral"),
        None: (0.0, 0.0, "Neutral"),
    }
    assert (
        collect_results_by_text(
            spark,
            sample.polarity.score,
            expected,
            "polarity",
            "subjectivity",
            "polarity_label",
        )
        == expected
    )


def test_polarity_on_fuzzed_texts(spark, corpus, garbled):
    senses = WORD_LISTS["polarity_lexicon"]
    expected = [
        (i, *phrase)
        for i, review in garbled
        for phrase in brute_force.extract_polarity_phrases(review, senses, ROLES)
    ]
    assert_same_rows(
        corpus.polarity.explain(reviews(spark, garbled)).drop("review"), expected
    )


@pytest.mark.parametrize("whole_words", [False, True])
def test_food_tagging_on_fuzzed_texts(spark, corpus, garbled, whole_words):
    expected_counts = [
        (
            i,
            food,
            sum(brute_force.contains_term(review, term, whole_words) for term in terms),
        )
        for food, terms in brute_force.normalize_keywords(
            WORD_LISTS["food_keywords"]
        ).items()
        for i, review in garbled
    ]
    tagged_df = FoodTagger(corpus.table("food_keywords"), whole_words).tag(
        reviews(spark, garbled)
    )
    assert_same_rows(
        tagged_df.drop("review"), [row for row in expected_counts if row[2]]
    )


def test_whole_word_join_matches_reference(spark, garbled):
    terms = {
        fragment for fragment in TEXT_FRAGMENTS if fragment == fragment.lower()
    } | {"very good", "good , bad !", "! !"}
    reviews_df = reviews(spark, garbled)
    result_df = match_whole_words_by_join(
        reviews_df, create_local_df(spark, zip(terms), "term string"), "found"
    )
    expected = [
        (
            i,
            sorted(
                term for term in terms if brute_force.contains_term(review, term, True)
            ),
        )
        for i, review in garbled
    ]
    assert_same_rows(result_df.select("review_id", sort_array("found")), expected)


def test_empty_word_lists_have_no_effect(spark, sample_dir):
    minimal_corpus = Corpus(
        spark, sample_dir, **{name: table(spark, name, []) for name in WORD_LISTS}
    )
    row = minimal_corpus.tagger.with_foods(
        minimal_corpus.score(
            minimal_corpus.cleaner.clean(reviews(spark, [(1, "The good pies!")]))
        )
    ).first()
    assert (row.clean_review, row.valence_score, row.polarity, row.foods) == (
        "the good pies",
        0,
        0,
        [],
    )


@pytest.mark.parametrize(
    "unit", ["Not very good pie! ", "GOOD ", "very ", "a-", "!", " ", "👍", "x"]
)
def test_long_text_is_processed_in_linear_time_without_truncation(spark, sample, unit):
    long_review_df = reviews(
        spark, [(1, "x " + unit * 100_000 + " bad kale")]
    ).repartition(1)
    result_df = sample.tagger.with_foods(
        sample.score(sample.cleaner.clean(long_review_df))
    )
    start_time = time.monotonic()
    row = result_df.withColumn("review", text.strip(col("review"))).first()
    assert time.monotonic() - start_time < 30
    assert row.clean_review.endswith("bad kale") and "kale salad" in row.foods


def test_scoring_tokenizes_and_looks_up_once_per_model_without_shuffle(sample):
    plan = get_physical_plan(
        sample.score(sample.reviews).where(
            "valence_label != polarity_label AND rating > 3"
        )
    )
    assert (
        "Exchange" not in plan
        and plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    )
    assert plan.count("look_up(") == 2
    assert plan.count("regexp_extract_all") == 2
    assert "GreaterThan(rating,3)" in plan
