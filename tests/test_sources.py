"""Test input reading and validation. The payloads and invalid rows are synthetic."""

import logging
import random

import pytest

from platewise.corpus import Corpus
from platewise.jobs import annotation, loading, recommendation
from platewise.plans.loading import load_review_feed
from platewise.sources import feed, formats
from platewise.sources.review_files import read_review_files
from platewise.sources.schemas import InvalidInputError
from platewise.sources.tables import read_table, stream_table
from platewise.streaming import reviews, searches
from tests import brute_force, samples
from tests.support import (
    assert_same_rows,
    append_input_files,
    get_physical_plan,
    collect_rows,
    read_table_rows,
    table,
    utc,
)

COLUMN_MAPPING = {
    "review_id": "id",
    "restaurant": "place",
    "rating": "stars",
    "review": "the.body",
    "posted_at": "written",
}


def make_payloads_with_field(field_name: str, *values: str) -> list[str]:
    return [f'{{"restaurant": "A", "{field_name}": {value}}}' for value in values]


PAYLOADS = {
    "ok": [
        ' \n{"extra": {"rating": 9}, "restaurant": "A", "Rating": 9} ',
        *make_payloads_with_field("rating", "1", "5", '"3"', "null"),
        *make_payloads_with_field(
            "posted_at", '"2024-02-29T23:59:59Z"', '"0001-01-01T00:00:00Z"', "null"
        ),
    ],
    "malformed": [
        *(
            None,
            "",
            "null",
            "42",
            '"text"',
            "[]",
            '[{"restaurant": "A"}]',
            "{'restaurant': 'A'}",
        ),
        *(
            '{"restaurant": "A"' + suffix
            for suffix in ("", ",}", "} x", "}{}", "},{}", "}]", '},"1"]')
        ),
        *make_payloads_with_field("rating", "04", "NaN"),
    ],
    "bad_restaurant": [
        "{}",
        '{"restaurant": null}',
        '{"restaurant": "\\u00a0 ", "rating": 0}',
        '{"RESTAURANT": "A"}',
    ],
    "bad_rating": make_payloads_with_field(
        "rating",
        "0",
        "6",
        "4.0",
        "4e0",
        "true",
        '""',
        '"04"',
        '" 4"',
        '"null"',
        "[4]",
        "9" * 50,
    ),
    "bad_time": make_payloads_with_field(
        "posted_at",
        *(
            "1736500000",
            '""',
            '"2025-02-29T00:00:00Z"',
            '"2025-01-01T24:00:00Z"',
            '"2025-01-01T23:59:60Z"',
        ),
        *(
            '"2025-01-01T00:00:00"',
            '"2025-01-01T00:00:00.5Z"',
            '"2025-01-01T00:00:00Z\\n"',
            '"0000-01-01T00:00:00Z"',
        ),
    ),
}


def parse_payloads(spark, payloads):
    return feed.parse_feed(
        table(
            spark,
            "review_feed",
            [(i, utc("2025-01-01"), p) for i, p in enumerate(payloads)],
        )
    )


@pytest.mark.parametrize("status", PAYLOADS)
def test_feed_statuses(spark, status):
    actual = {
        PAYLOADS[status][i]: actual_status
        for i, actual_status in collect_rows(
            parse_payloads(spark, PAYLOADS[status]).select("line_id", "status")
        )
    }
    assert actual == dict.fromkeys(PAYLOADS[status], status)


def test_valid_records_are_parsed_once_and_values_are_preserved(spark):
    payload = r'{"review":"null","posted_at":"2025-01-31T18:05:00Z","rating":"4","restaurant":" \"Caf\u00e9\"\n"}'
    accepted_df = feed.get_accepted_reviews(parse_payloads(spark, [payload])).drop(
        "line_id", "received_at"
    )
    assert get_physical_plan(accepted_df).count("parseJson") == 1
    assert collect_rows(accepted_df) == [
        (' "Café"\n', 4, "null", utc("2025-01-31T18:05:00"))
    ]


def test_loaded_feed_matches_reference_json_parser(spark, data_dir):
    expected = {
        (line_id, *brute_force.parse_feed_payload(payload))
        for line_id, _, payload in read_table_rows(data_dir, "review_feed")
    }
    assert_same_rows(load_review_feed(spark, data_dir), expected)


def test_reloading_feed_adds_only_new_records(spark, tmp_path):
    for batch in (samples.FEED[:5], samples.FEED, []):
        output = loading.load_feed(
            Corpus(spark, append_input_files(tmp_path / "in", review_feed=batch)),
            tmp_path / "out",
        )
    assert sorted(row.line_id for row in output.read("feed_reviews").collect()) == [
        1,
        2,
        3,
    ]
    quarantine_df = output.read("quarantine").select("line_id", "payload")
    assert_same_rows(
        quarantine_df, [(line_id, payload) for line_id, _, payload in samples.FEED[4:]]
    )


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_review_files_round_trip(spark, tmp_path, file_format):
    rng = random.Random(5)
    fragments = [*'"\\,\r\n \t#\x00\ufeffé😍a', "null", "\\N", '""', "\r\n"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(2000)),
        "long " * 300_000,
    ]
    rows = samples.REVIEWS + [
        (100 + i, rng.choice(texts[:50]), None, text, None)
        for i, text in enumerate(texts)
    ]
    source_df = table(spark, "reviews", rows).selectExpr(
        "review", "1 AS extra", "* EXCEPT (review)"
    )
    path = str(tmp_path / "delivery")
    formats.create_writer(
        source_df.withColumnsRenamed(COLUMN_MAPPING), file_format
    ).save(path)
    assert_same_rows(read_review_files(spark, path, file_format, COLUMN_MAPPING), rows)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_rejects_incomplete_or_invalid_column_mappings(spark, tmp_path, file_format):
    path = str(tmp_path / "delivery")
    formats.create_writer(table(spark, "reviews", samples.REVIEWS), file_format).save(
        path
    )
    with pytest.raises(InvalidInputError, match="lacks rating, review, posted_at"):
        read_review_files(
            spark,
            path,
            file_format,
            {"review_id": "review_id", "restaurant": "restaurant"},
        )
    with pytest.raises(InvalidInputError, match="stars must be int but is missing"):
        read_review_files(spark, path, file_format, COLUMN_MAPPING)


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_rejects_missing_columns_and_type_mismatches(spark, tmp_path, read):
    invalid_df = table(spark, "reviews", samples.REVIEWS).selectExpr(
        "review_id", "string(rating)", "review", "posted_at"
    )
    invalid_df.write.parquet(str(tmp_path / "reviews.parquet"))
    expected_error = (
        "restaurant must be string but is missing; rating must be int but is string"
    )
    with pytest.raises(InvalidInputError, match=expected_error):
        read(spark, tmp_path, "reviews")


@pytest.mark.parametrize(
    ("name", "row", "fault"),
    [
        ("valence_lexicon", ("odd", 4.1), "valence"),
        ("valence_lexicon", ("odd", float("nan")), "valence"),
        ("rule_words", ("odd", "amplifier"), "role"),
        ("polarity_lexicon", ("odd", 1, -1.5, 0.5, 1.0, False), "polarity"),
        ("polarity_lexicon", ("odd", 1, 0.5, None, 1.0, False), "subjectivity"),
        ("polarity_lexicon", ("odd", 1, 0.5, 0.5, 0.0, False), "intensity"),
    ],
)
def test_rejects_invalid_word_lists(spark, tmp_path, name, row, fault):
    append_input_files(tmp_path, **samples.WORD_LISTS)
    corpus = Corpus(
        spark, append_input_files(tmp_path, **samples.ROWS_BY_TABLE, **{name: [row]})
    )
    with pytest.raises(InvalidInputError, match=f"'odd': {fault}"):
        loading.load_word_lists(corpus)
    for job in (annotation.annotate, reviews.annotate):
        with pytest.raises(InvalidInputError, match=f"'odd': {fault}"):
            job(corpus, tmp_path / "out")


@pytest.mark.parametrize(
    ("row", "fault"),
    [(("pie", 99, []), "food 'pie'"), (("tart", 1, []), "food_order '1'")],
)
def test_rejects_dictionary_with_duplicates(spark, tmp_path, row, fault):
    input_dir = append_input_files(
        tmp_path, food_keywords=[*samples.WORD_LISTS["food_keywords"], row]
    )
    with pytest.raises(InvalidInputError, match=fault):
        loading.load_dictionary(Corpus(spark, input_dir))
    for job in (recommendation.recommend_unlisted, searches.food_demand):
        with pytest.raises(InvalidInputError, match=fault):
            job(Corpus(spark, input_dir), tmp_path / "out")


def test_warns_about_blank_terms_and_foods_without_terms(sample, caplog):
    with caplog.at_level(logging.WARNING, "platewise"):
        loading.load_dictionary(sample)
    assert sorted(caplog.messages) == [
        "'house platter' has no usable term, so no review can mention it",
        "'kale salad': rejected the blank terms [' ', None]",
    ]
