"""Tests for extracting praise and complaint terms per dish. The inline reviews are synthetic."""

import re
from collections import defaultdict

from platewise.plans.rankings import food_praise_and_complaints
from tests import brute_force, samples
from tests.support import assert_same_rows, append_input_files, read_table_rows


def test_opinions_match_worked_example(spark, tmp_path):
    reviews = [
        (1, "Elm", 5, "GOOD pie, good pie. Good pie! The staff were bad."),
        (2, "Elm", None, "The pie was not very good\nGreat ale and great pies"),
        (
            3,
            "Elm",
            1,
            "Great pie 👍 and not bad at all. A bad piece. The pie was fine, very",
        ),
        (4, None, 1, "Bad pie"),
        (5, "Elm", 1, None),
    ]
    expected = [
        ("pie", "Elm", "praise", 1, "great", 2, 2),
        ("pie", "Elm", "praise", 2, "good", 1, 1),
        ("pie", "Elm", "praise", 3, "not bad", 1, 3),
        ("pie", "Elm", "complaint", 1, "not good", 1, 2),
        ("ale", "Elm", "praise", 1, "great", 1, 2),
    ]
    input_dir = append_input_files(tmp_path, reviews=reviews, **samples.WORD_LISTS)
    assert_same_rows(food_praise_and_complaints(spark, input_dir), expected)


def test_opinions_match_python_reference(spark, data_dir):
    terms_by_food = brute_force.normalize_keywords(
        read_table_rows(data_dir, "food_keywords")
    )
    roles = dict(read_table_rows(data_dir, "rule_words"))
    senses_by_word = defaultdict(list)
    for sense in read_table_rows(data_dir, "polarity_lexicon"):
        senses_by_word[sense[0]].append(sense)

    review_ids_by_group = defaultdict(lambda: defaultdict(set))
    for review_id, restaurant, _, text, _ in read_table_rows(data_dir, "reviews"):
        for sentence in re.split(
            f"\n|(?<=[.!?])(?=[{brute_force.WHITE_SPACE}])", text or ""
        ):
            foods = [
                food
                for food in terms_by_food
                if any(
                    brute_force.contains_term(sentence, term, True)
                    for term in terms_by_food[food]
                )
            ]
            matched_senses = [
                sense
                for token in set(brute_force.tokenize(sentence))
                for sense in senses_by_word[token]
            ]
            for _, phrase, negated, polarity, _ in brute_force.extract_polarity_phrases(
                sentence, matched_senses, roles
            ):
                word, sentiment = phrase.split(" ")[-1], (
                    "praise" if polarity > 0 else "complaint"
                )
                is_opinion = abs(round(polarity, 9)) > 0.05 and not any(
                    sense[5] for sense in senses_by_word[word]
                )
                for food in foods if is_opinion and restaurant is not None else []:
                    review_ids_by_group[food, restaurant, sentiment][
                        "not " * negated + word
                    ].add(review_id)

    expected = [
        (*key, rank, opinion, len(review_ids[opinion]), min(review_ids[opinion]))
        for key, review_ids in review_ids_by_group.items()
        for rank, opinion in enumerate(
            sorted(sorted(review_ids), key=lambda term: -len(review_ids[term]))[:3],
            start=1,
        )
    ]
    assert expected
    assert_same_rows(food_praise_and_complaints(spark, data_dir), expected)
