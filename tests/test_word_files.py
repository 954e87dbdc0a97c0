"""Tests for word list imports, using synthetic data in the same formats as the published files."""

import pytest

from platewise.jobs.loading import import_word_list
from platewise.sources.schemas import InvalidInputError
from platewise.sources.tables import read_table
from tests.support import assert_same_rows

POLARITY_XML = """<?xml version="1.0" encoding="utf-8"?>
<sentiment language="en">
<word form="Pretty" pos="JJ" sense="pleasing" polarity="0.5" subjectivity="1.0" />
<word form="pretty" pos="RB" polarity="0.0" subjectivity="0.2" intensity="1.3" />
</sentiment>
"""
CASES = {
    "stop_words": ("The\r\n\n don't \n", [("the",), ("don't",)]),
    "valence_lexicon": (
        ':D\t2.0\t0.4\t[2, 2]\n:d\t3.0\n"(\t-1.5\nflat\t0\n\n',
        [(":d", 2.5), ('"(', -1.5)],
    ),
    "rule_words": (
        "not,negator\nbut,contrast\n",
        [("not", "negator"), ("but", "contrast")],
    ),
    "polarity_lexicon": (
        POLARITY_XML,
        [("pretty", 1, 0.0, 0.2, 1.3, True), ("pretty", 2, 0.5, 1.0, 1.0, False)],
    ),
    "food_keywords": (
        '{"tart": ["tart", "flan "],\n"ale": []}',
        [("tart", 1, ["tart", "flan "]), ("ale", 2, [])],
    ),
    "name_rules": (
        '1,(Annex),\n2,"Inn, Bar",I&B\n',
        [(1, "(Annex)", ""), (2, "Inn, Bar", "I&B")],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_imports_file_as_input_table(spark, tmp_path, name):
    content, expected = CASES[name]
    (tmp_path / "list").write_text(content)
    import_word_list(spark, name, str(tmp_path / "list"), tmp_path / "data")
    assert_same_rows(read_table(spark, tmp_path / "data", name), expected)


def test_derives_lemmas_from_rules_and_exceptions(spark, tmp_path):
    nouns = ["dish", "curry", "goose", "glass", "glasses", "base", "basis", "hot_dog"]
    (tmp_path / "index.noun").write_text(
        "  1 A licence line\n" + "".join(f"{noun} n 1 1 @ 1 0 1\n" for noun in nouns)
    )
    (tmp_path / "noun.exc").write_text("geese goose\nbases basis\nmice mouse\n")
    import_word_list(spark, "lemmas", str(tmp_path), tmp_path / "data")
    lemmas = dict(read_table(spark, tmp_path / "data", "lemmas").collect())
    expected = {
        "dishes": "dish",
        "curries": "curry",
        "geese": "goose",
        "glasses": "glass",
        "bases": "basis",
    }
    assert expected.items() <= lemmas.items()
    assert not {"dish", "mice", "hot_dogs", "s"} & lemmas.keys()


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("valence_lexicon", "good\t400"),
        ("rule_words", "very,amplifier"),
        ("polarity_lexicon", POLARITY_XML.replace("1.3", "0")),
        ("food_keywords", '{"tart": [], "tart": ["flan"]}'),
    ],
)
def test_import_rejects_invalid_word_list(spark, tmp_path, name, content):
    (tmp_path / "list").write_text(content)
    with pytest.raises(InvalidInputError):
        import_word_list(spark, name, str(tmp_path / "list"), tmp_path / "data")
    assert not (tmp_path / "data").exists()


def test_import_does_not_overwrite_existing_table(spark, sample_dir, tmp_path):
    (tmp_path / "list").write_text("the\n")
    with pytest.raises(Exception, match="already exists"):
        import_word_list(spark, "stop_words", str(tmp_path / "list"), sample_dir)
