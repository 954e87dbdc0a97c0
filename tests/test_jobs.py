"""End-to-end tests for the jobs' published outputs and idempotency."""

import pytest

from platewise.corpus import Corpus
from platewise.functions.scores import BlendWeights
from platewise.jobs import annotation, evaluation, maintenance, recommendation
from platewise.operators import edits
from platewise.operators.classifier import Classifier
from platewise.operators.mentions import FoodTagger, explode_foods
from platewise.operators.ranking import blended_ranking, get_winners_by_blend
from platewise.operators.scorecards import full_scorecards
from platewise.placement import create_local_df
from platewise.plans.rankings import refresh_scorecards
from platewise.sources import formats
from tests import samples
from tests.support import (
    assert_same_rows,
    append_input_files,
    collect_rows,
    run_sql,
    stop_before_publishing,
    read_table_rows,
    table,
)


@pytest.fixture(scope="module")
def annotated_dir(small, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("annotated")
    for _ in range(2):
        annotation.annotate(small, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def annotated(spark, annotated_dir):
    return spark.read.parquet(f"{annotated_dir}/{annotation.ANNOTATED}/current")


@pytest.fixture(scope="module")
def ranking(small):
    return recommendation.rank_all(small, small.tagger)


def test_annotation_outputs_each_review_exactly_once(annotated, small, small_dir):
    assert_same_rows(annotated.select(small.reviews.columns), small.reviews)
    scores_df = annotated.select("review_id", *annotation.TEXT_COLUMNS)
    assert_same_rows(scores_df, run_sql(small_dir, "stream_annotate_reviews"))


def test_blended_ranking_matches_worked_example(spark):
    reviews = [
        (1, "Alder", 2, "Cold pizza.", -0.5, "Negative", -0.4, "Negative", "Negative"),
        (2, "Alder", 5, "Good PIZZA!", 0.9, "Positive", 0.8, "Positive", "Positive"),
        (3, "Cedar", 4, "Fine pizza.", 0.05, "Positive", 0.05, "Neutral", "Positive"),
        (4, "Birch", 4, "Pizza, too.", 0.05, "Positive", 0.05, "Neutral", "Positive"),
        (5, "Dune", 3, "Dear pizza.", -0.05, "Negative", -0.05, "Neutral", "Neutral"),
        (6, "Dune", 5, "Good steak.", 0.6, "Positive", 0.7, "Positive", "Positive"),
    ]
    schema = (
        "review_id bigint, restaurant string, rating int, review string, valence_score double, valence_label string, "
        "polarity double, polarity_label string, classifier_label string"
    )
    tagger = FoodTagger(table(spark, "food_keywords", [("pizza", 1, ["pizza"])]))
    scorecards_df = full_scorecards(
        explode_foods(tagger.mentioning(create_local_df(spark, reviews, schema)))
    )
    assert sorted(
        collect_rows(
            blended_ranking(scorecards_df).select(
                "rank", "restaurant", "combined_score", "snippet"
            )
        )
    ) == [
        (1, "Birch", 6.675, "Pizza, too."),
        (2, "Cedar", 6.675, "Fine pizza."),
        (3, "Alder", 5.7, "Good PIZZA!"),
        (4, "Dune", 3.325, "Dear pizza."),
    ]
    assert (
        blended_ranking(scorecards_df, BlendWeights(1, 0, 0))
        .where("rank = 1")
        .first()
        .restaurant
        == "Alder"
    )


def test_full_ranking_combines_scorecards_snippets_and_predictions(
    ranking, annotated, small_dir
):
    scorecards = run_sql(small_dir, "restaurant_scorecards")
    assert_same_rows(ranking.select(scorecards.column_names), scorecards)
    snippets = run_sql(small_dir, "representative_reviews").select(
        ["food", "restaurant", "snippet"]
    )
    assert_same_rows(ranking.select(snippets.column_names), snippets)

    ranking_pdf = ranking.toPandas().sort_values(["food", "restaurant"])
    mentions_pdf = run_sql(small_dir, "tag_food_mentions").to_pandas()
    labeled_pdf = mentions_pdf.merge(
        annotated.select("review_id", "classifier_label").toPandas()
    )
    ratios = (
        (labeled_pdf.classifier_label == "Positive")
        .groupby([labeled_pdf.food, labeled_pdf.restaurant])
        .mean()
    )
    assert list(ranking_pdf.classifier_ratio) == pytest.approx(list(ratios))
    assert list(ranking_pdf["rank"]) == list(
        ranking_pdf.groupby("food").combined_score.rank(method="first", ascending=False)
    )


def test_blend_winners_with_one_model_excluded(ranking):
    pdf = ranking.toPandas().sort_values("rank")
    pdf["score"] = (
        10 * (0.4 * (pdf.valence_avg + 1) / 2 + 0.3 * pdf.classifier_ratio) / 0.7
    ).round(9)
    expected_pdf = pdf.loc[
        pdf.groupby("food").score.idxmax(), ["food", "restaurant", "score", "rank"]
    ]
    winners_df = get_winners_by_blend(
        ranking, {"trial": BlendWeights().without("polarity")}
    )
    assert expected_pdf["rank"].max() > 1
    assert_same_rows(winners_df.drop("blend"), expected_pdf.itertuples(index=False))


def test_each_query_returns_top_three_restaurants_or_failure_status(
    small, small_dir, ranking, tmp_path
):
    output = recommendation.recommend_all(small, tmp_path)
    ranked_by_food = {
        food: list(group.sort_values("rank").restaurant)
        for food, group in ranking.toPandas().groupby("food")
    }
    resolved = collect_rows(run_sql(small_dir, "resolve_food_queries"))
    expected = []
    for query_id, _, food, _ in resolved:
        if food not in ranked_by_food:
            expected.append(
                (query_id, 0, "no_reviews" if food else "unknown_food", food, 0, None)
            )
        for rank, restaurant in enumerate(ranked_by_food.get(food, [])[:3], start=1):
            expected.append(
                (query_id, rank, "ok", food, len(ranked_by_food[food]), restaurant)
            )

    answers_df = output.read("answers")
    assert {row[2] for row in expected} == {"ok", "no_reviews", "unknown_food"}
    assert_same_rows(answers_df.select(answers_df.columns[:6]), expected)
    assert_same_rows(
        output.read("rankings"),
        ranking.where(ranking.food.isin({row[2] for row in resolved})),
    )
    assert (
        output.read("searchable_foods").count() == small.table("food_keywords").count()
    )


def test_single_queries_use_stored_table_without_training(
    small, annotated_dir, ranking, monkeypatch
):
    monkeypatch.delattr(Classifier, "fit")
    answer = recommendation.recommend_one(small, annotated_dir, " Pot Pies ")
    common_columns = [
        name for name in answer.ranking.columns if name in ranking.columns
    ]
    assert (answer.status, answer.food) == ("ok", "pie")
    assert_same_rows(
        answer.ranking.select(common_columns),
        ranking.where("food = 'pie'").select(common_columns),
    )

    for query, status in [
        ("%%%", "unknown_food"),
        ("  ", "unknown_food"),
        ("house platter", "no_reviews"),
    ]:
        answer = recommendation.recommend_one(small, annotated_dir, query)
        assert (
            answer.status == status
            and answer.ranking.isEmpty()
            and ("pie",) in collect_rows(answer.try_instead)
        )


def test_unknown_food_does_not_require_reviews_table(spark, tmp_path):
    corpus = Corpus(spark, append_input_files(tmp_path, **samples.WORD_LISTS))
    assert (
        recommendation.recommend_one(corpus, tmp_path / "out", "sushi").status
        == "unknown_food"
    )


def test_warns_when_stored_table_has_different_settings(
    spark, small, small_dir, sample, annotated_dir, caplog
):
    recommendation.recommend_one(small, annotated_dir, "pie")
    assert not caplog.messages
    recommendation.recommend_one(
        Corpus(spark, small_dir, seed=1, reviews=sample.reviews), annotated_dir, "pie"
    )
    assert caplog.messages == [
        "annotated_reviews was made with other reviews, seed; run annotate to renew it"
    ]


def test_evaluation_publishes_consistent_metrics(small, small_dir, annotated, tmp_path):
    output = evaluation.evaluate(small, tmp_path)
    summary_df = output.read("model_summary")
    lexicon_rows = [
        (*row, None, None)
        for row in collect_rows(run_sql(small_dir, "lexicon_model_metrics"))
    ]
    assert_same_rows(summary_df.where("model != 'classifier'"), lexicon_rows)

    holdout_df = annotated.where("split = 'test'")
    confusion_df = output.read("confusion_matrices").where(
        "model = 'classifier' AND n > 0"
    )
    assert_same_rows(
        confusion_df.drop("model", "support"),
        holdout_df.groupBy("true_label", "classifier_label").count(),
    )
    metrics = summary_df.where("model = 'classifier'").first()
    assert (
        metrics.accuracy
        == holdout_df.where("true_label = classifier_label").count()
        / holdout_df.count()
    )
    assert metrics.accuracy == pytest.approx(metrics.weighted_recall)
    assert metrics.accuracy == pytest.approx(
        metrics.cv_mean, abs=0.02 + 2 / metrics.n**0.5
    )
    row_counts = {
        name: output.read(name).count()
        for name in ("class_reports", "fold_accuracies", "model_metrics")
    }
    assert row_counts == {
        "class_reports": 18,
        "fold_accuracies": 5,
        "model_metrics": 14,
    }


def test_export_overwrites_previous_export(sample, tmp_path):
    expected = [
        (3, 13),
        (8, 12),
        (9, 12),
        (9, 13),
        (9, 13),
        (9, 4),
        (3, 30),
        (36, 13),
        (13, 13),
        (5, 13),
        (3, 13),
    ]
    for file_format in formats.FORMATS:
        output = evaluation.export_reports(
            sample, tmp_path / "new" / "folder", file_format
        )
        index_rows = sorted(output.read("report_index").collect())
        assert [(row.row_count, row.n_total) for row in index_rows] == expected
        assert output.names == [*(row.dataset for row in index_rows), "report_index"]
        exported_df = formats.create_reader(sample.spark, file_format).load(
            f"{tmp_path}/new/folder/09_polarity_points/current"
        )
        assert exported_df.count() == 13


def test_merge_reports_change_counts(spark, sample, tmp_path):
    counts = [
        collect_rows(maintenance.merge_edits(sample, tmp_path).read("merge_counts"))
        for _ in range(2)
    ]
    assert counts == [[(1, 2, 1)], [(0, 0, 0)]]


def test_merged_reviews_can_override_source_reviews(
    spark, sample, sample_dir, tmp_path
):
    merged_df = edits.filter_not_deleted(
        maintenance.merge_edits(sample, tmp_path).read(maintenance.MERGED)
    )
    mentions_df = Corpus(spark, sample_dir, reviews=merged_df).valence_mentions()
    assert collect_rows(
        mentions_df.where("food = 'soup'").select("restaurant", "valence_label")
    ) == [("Fir", "Positive")]


def test_incremental_scorecard_refresh_matches_full_rebuild(spark, small_dir, tmp_path):
    tables = {
        name: read_table_rows(small_dir, name)
        for name in [*samples.WORD_LISTS, *samples.ROWS_BY_TABLE]
    }
    tables["reviews"] = collect_rows(run_sql(small_dir, "merge_review_edits"))
    rebuilt = run_sql(append_input_files(tmp_path, **tables), "restaurant_scorecards")
    assert_same_rows(refresh_scorecards(spark, small_dir), rebuilt)


@pytest.mark.parametrize("first", [0, 1])
def test_handles_out_of_order_edits_and_interrupted_runs(
    spark, sample_dir, tmp_path, first
):
    merged = run_sql(sample_dir, "merge_review_edits")
    updated_tables = {
        **samples.WORD_LISTS,
        **samples.ROWS_BY_TABLE,
        "reviews": collect_rows(merged),
    }
    rebuilt = run_sql(
        append_input_files(tmp_path / "after", **updated_tables),
        "restaurant_scorecards",
    )

    input_dir = append_input_files(
        tmp_path / "in", reviews=samples.REVIEWS, **samples.WORD_LISTS
    )
    jobs = (maintenance.merge_edits, maintenance.refresh_scorecards)
    corpus = Corpus(
        spark, append_input_files(input_dir, review_edits=samples.EDITS[first::2])
    )
    for job in jobs:
        job(corpus, tmp_path / "out")
    corpus = Corpus(
        spark, append_input_files(input_dir, review_edits=samples.EDITS[1 - first :: 2])
    )
    for job in jobs:
        with stop_before_publishing():
            job(corpus, tmp_path / "out")
        output = job(corpus, tmp_path / "out")

    assert_same_rows(
        edits.filter_not_deleted(output.read(maintenance.MERGED)).select(
            merged.column_names
        ),
        merged,
    )
    assert_same_rows(
        output.read(maintenance.SCORECARDS).select(rebuilt.column_names), rebuilt
    )
