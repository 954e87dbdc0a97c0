"""Test the command-line interface."""

import pytest

from platewise import cli
from platewise.sources import formats
from platewise.sources.outputs import Output
from platewise.sources.tables import read_table
from tests import samples
from tests.support import assert_same_rows, append_input_files, table


@pytest.fixture
def run(spark, monkeypatch, capsys, sample_dir, tmp_path):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_command(*args: str, source: str = sample_dir) -> tuple[int, str]:
        exit_code = cli.main(
            [*args, "--input", str(source), "--output", str(tmp_path / "out")]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_batch_and_streaming_jobs_print_output_paths(run, tmp_path):
    assert (
        f"quarantine\t{tmp_path}/out/_parts/quarantine/000001-" in run("load-feed")[1]
    )
    assert "food_demand\t" in run("stream-demand", "--files-per-batch", "1")[1]


def test_ask_prints_ranking_or_suggestions(run):
    exit_code, output = run("ask", "Pies", "--weights", "1,0,0")
    assert exit_code == 0 and "1st" in output and "A stale piece" in output
    exit_code, output = run("ask", "Pies", "--whole-words")
    assert exit_code == 0 and "Alder Inn" in output and "A stale piece" not in output
    exit_code, output = run("ask", "sushi")
    assert exit_code == 1 and "Try one of these: ale, crêpes, house platter" in output


def test_full_ranking_requires_only_imported_reviews(spark, run, tmp_path):
    # These reviews are synthetic.
    lines = [
        f"{review_id},Place {review_id},1,Bland soggy tacos," for review_id in range(30)
    ] + ["30,Best,5,Superb tacos!,"]
    (tmp_path / "in.csv").write_text(
        "\n".join(["review_id,restaurant,rating,review,posted_at", *lines])
    )
    assert (
        run(
            "import-reviews",
            "--format",
            "csv",
            "--single-line",
            source=tmp_path / "in.csv",
        )[0]
        == 0
    )

    def get_ranking_rows(*options: str) -> list[dict]:
        rows = [
            line.split("\t")
            for line in run("ask", "tacos", *options, source=tmp_path / "out")[
                1
            ].splitlines()
        ]
        return [dict(zip(rows[0], row)) for row in rows if row[0] == "taco"]

    top_row, *other_rows = get_ranking_rows()
    assert (top_row["restaurant"], top_row["valence_pos"], top_row["polarity_pos"]) == (
        "Best",
        "1",
        "1",
    )
    assert [row["valence_neg"] for row in other_rows] == ["1"] * 30
    assert (
        len(get_ranking_rows("--show", "2")) == 2
        and spark.read.parquet(f"{tmp_path}/out/last_answer/current").count() == 31
    )


def test_missing_word_list_requires_starter_lists_or_table_override(
    run, sample_dir, tmp_path
):
    input_dir = append_input_files(tmp_path / "in", reviews=samples.REVIEWS, lemmas=[])
    exit_code, output = run("sketch-reach", source=input_dir)
    assert exit_code == 2 and "has no table food_keywords" in output
    assert run("sketch-reach", "--starter-lists", source=input_dir)[0] == 0
    assert (
        run(
            "sketch-reach",
            "--tables",
            f"food_keywords={sample_dir}/food_keywords.parquet",
            source=input_dir,
        )[0]
        == 0
    )
    assert run("sketch-reach", "--tables", "dishes=elsewhere")[0] == 2


def test_job_reads_table_published_by_upstream_job(spark, run, tmp_path):
    assert run("unify-names")[0] == 0
    assert (
        run(
            "unify-names", "--tables", f"reviews={tmp_path}/out/unified_reviews/current"
        )[0]
        == 0
    )
    assert_same_rows(
        Output(spark, tmp_path / "out").read("renaming_counts"), [(14, 0, 2)]
    )


def test_named_query_is_published_in_requested_format(spark, run, tmp_path):
    assert run("query", "corpus_summary", "--format", "csv")[0] == 0
    assert list(tmp_path.glob("out/corpus_summary/current/*.csv"))
    assert_same_rows(
        Output(spark, tmp_path / "out").read("corpus_summary"), [(14, 9, 1, 1, 3, 3)]
    )


def test_import_reviews_validates_column_mapping_and_loads_json(spark, run, tmp_path):
    formats.create_writer(table(spark, "reviews", samples.REVIEWS), "json").save(
        str(tmp_path / "in")
    )
    exit_code, output = run(
        "import-reviews",
        "--format",
        "json",
        "--columns",
        "review_id=id",
        source=tmp_path / "in",
    )
    assert exit_code == 2 and "lacks restaurant" in output
    assert run("import-reviews", "--format", "json", source=tmp_path / "in")[0] == 0
    assert_same_rows(read_table(spark, tmp_path / "out", "reviews"), samples.REVIEWS)
