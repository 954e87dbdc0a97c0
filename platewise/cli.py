"""Run the review analytics jobs: `platewise <command> --input FOLDER --output FOLDER`."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from platewise.corpus import Corpus
from platewise.functions.scores import BlendWeights
from platewise.jobs import (
    annotation,
    backtest,
    dish_index,
    evaluation,
    insights,
    lexicon,
    loading,
    maintenance,
    monitoring,
    naming,
    recommendation,
    refreshing,
    retraining,
    training,
)
from platewise.operators.features import MAX_TERMS
from platewise.operators.labelling import SEED
from platewise.operators.lexicon_learning import MIN_REVIEWS, PENALTY
from platewise.operators.searches import OK
from platewise.plans.catalog import QUERIES
from platewise.session import get_session
from platewise.sources.formats import FORMATS
from platewise.sources.outputs import Output
from platewise.sources.schemas import SCHEMAS, InvalidInputError
from platewise.sources.word_files import READERS
from platewise.streaming import feed, reviews, searches
from platewise.streaming.runner import TriggerConfig

JOBS = {
    "annotate": annotation.annotate,
    "index-dishes": dish_index.index_dishes,
    "evaluate": evaluation.evaluate,
    "export": evaluation.export_reports,
    "recommend": recommendation.recommend_all,
    "recommend-unlisted": recommendation.recommend_unlisted,
    "recommend-users": recommendation.recommend_for_users,
    "backtest": backtest.backtest,
    "refresh-rankings": refreshing.refresh_rankings,
    "train": training.train,
    "tune": training.tune,
    "retrain": retraining.retrain,
    "learn-lexicon": lexicon.learn_lexicon,
    "monitor-drift": monitoring.monitor_drift,
    "unify-names": naming.unify_names,
    "load-feed": loading.load_feed,
    "merge-edits": maintenance.merge_edits,
    "refresh-scorecards": maintenance.refresh_scorecards,
    "complaint-themes": insights.find_complaint_themes,
    "sketch-reach": insights.sketch_food_reach,
}
# Options that apply only to some jobs.
JOB_SETTINGS = ("file_format", "weights", "cut_off", "min_reviews", "penalty", "since")
STREAMS = {
    "stream-ingest": feed.ingest,
    "stream-classify": feed.classify,
    "stream-annotate": reviews.annotate,
    "stream-accuracy": reviews.daily_accuracy,
    "stream-leaderboard": reviews.leaderboard,
    "stream-ratings": reviews.edited_ratings,
    "stream-answers": searches.answer_queries,
    "stream-demand": searches.food_demand,
    "stream-sessions": searches.search_sessions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if a search query has no recommendation and 2 if the input is invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("platewise").setLevel(logging.INFO)
    try:
        return options.handler(options) or 0
    except InvalidInputError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, doc_source: Callable | None = None
    ) -> argparse.ArgumentParser:
        description = (doc_source or handler).__doc__
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(handler=handler)
        return subparser

    def add_corpus_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder to publish the results in"
        )
        subparser.add_argument(
            "--max-terms",
            type=int,
            default=MAX_TERMS,
            help="size of the classifier's vocabulary",
        )
        subparser.add_argument(
            "--seed", type=int, default=SEED, help="seed of the train/test split"
        )
        subparser.add_argument(
            "--whole-words",
            action="store_true",
            help="do not find dishes inside longer words",
        )
        subparser.add_argument(
            "--starter-lists",
            action="store_true",
            help="use built-in word lists for missing ones",
        )
        subparser.add_argument(
            "--tables",
            type=_parse_mapping,
            default={},
            metavar="NAME=PATH,...",
            help="input tables that lie elsewhere",
        )
        return subparser

    for name, job in JOBS.items():
        add_corpus_args(add_command(name, _run_job, job))
    for name, job in STREAMS.items():
        stream_cmd = add_corpus_args(add_command(name, _run_stream, job))
        stream_cmd.add_argument(
            "--files-per-batch", type=int, help="most new files in one micro-batch"
        )
        stream_cmd.add_argument(
            "--interval",
            help="keep running, with a micro-batch this often, such as '1 minute'",
        )

    ask_cmd = add_corpus_args(add_command("ask", _run_recommendation))
    ask_cmd.add_argument("text", help="what you want to eat")
    ask_cmd.add_argument("--show", type=int, help="print only this many restaurants")
    for name, default in (
        ("backtest", backtest.CUT_OFF),
        ("retrain", retraining.CUT_OFF),
    ):
        subparsers.choices[name].add_argument(
            "--cut-off",
            type=datetime.fromisoformat,
            default=default,
            help="such as 2024-07-01; in UTC by default",
        )
    learn_cmd = subparsers.choices["learn-lexicon"]
    learn_cmd.add_argument(
        "--min-reviews",
        type=int,
        default=MIN_REVIEWS,
        help="fewest reviews that must use a word",
    )
    learn_cmd.add_argument(
        "--penalty",
        type=float,
        default=PENALTY,
        help="how strongly valences are drawn towards 0",
    )
    subparsers.choices["monitor-drift"].add_argument(
        "--since", type=date.fromisoformat, help="first UTC day to check"
    )
    for name in ("ask", "recommend", "recommend-unlisted", "recommend-users"):
        subparsers.choices[name].add_argument(
            "--weights",
            type=_parse_blend_weights,
            default=BlendWeights(),
            metavar="VALENCE,POLARITY,CLASSIFIER",
        )

    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'queries'"
    )
    reviews_cmd = add_command("import-reviews", _import_reviews, loading.import_reviews)
    reviews_cmd.add_argument(
        "--columns", type=_parse_mapping, metavar="review_id=id,restaurant=place,..."
    )
    reviews_cmd.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV value holds a line break, so files are split",
    )
    words_cmd = add_command("import-words", _import_words, loading.import_word_list)
    words_cmd.add_argument("name", choices=READERS)
    for subparser in (query_cmd, reviews_cmd, words_cmd):
        subparser.add_argument("--input", required=True)
        subparser.add_argument("--output", required=True)
    for subparser in (query_cmd, reviews_cmd, subparsers.choices["export"]):
        subparser.add_argument(
            "--format", dest="file_format", choices=FORMATS, default="parquet"
        )

    add_command("queries", _list_queries)
    add_command("tables", _list_tables).add_argument("--output", required=True)
    return parser


def _parse_blend_weights(text: str) -> BlendWeights:
    return BlendWeights._make(float(weight) for weight in text.split(","))


def _parse_mapping(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def _corpus(options: argparse.Namespace) -> Corpus:
    spark = get_session()
    if unknown := options.tables.keys() - SCHEMAS.keys():
        raise InvalidInputError(
            f"there is no input table called {', '.join(sorted(unknown))}"
        )
    tables = {name: spark.read.parquet(path) for name, path in options.tables.items()}
    settings = (
        options.max_terms,
        options.seed,
        options.whole_words,
        options.starter_lists,
    )
    return Corpus(spark, options.input, *settings, **tables)


def _run_job(options: argparse.Namespace) -> None:
    settings = {
        name: getattr(options, name) for name in JOB_SETTINGS if name in options
    }
    _print_tables(JOBS[options.command](_corpus(options), options.output, **settings))


def _run_stream(options: argparse.Namespace) -> None:
    trigger = TriggerConfig(options.files_per_batch, options.interval)
    _print_tables(STREAMS[options.command](_corpus(options), options.output, trigger))


def _import_reviews(options: argparse.Namespace) -> None:
    read_options = (options.file_format, options.columns, options.single_line)
    loading.import_reviews(get_session(), options.input, options.output, *read_options)


def _import_words(options: argparse.Namespace) -> None:
    loading.import_word_list(get_session(), options.name, options.input, options.output)


def _run_recommendation(options: argparse.Namespace) -> int:
    """Rank restaurants for one search query. The first call stores aggregates that later calls reuse.

    The full ranking is published as `last_answer` and printed as tab-separated values.
    """
    answer = recommendation.recommend_one(
        _corpus(options), options.output, options.text, options.weights
    )
    if answer.status != OK:
        foods = (row.food for row in answer.try_instead.toLocalIterator())
        print(
            f"No recommendation ({answer.status}). Try one of these: {', '.join(foods)}"
        )
        return 1
    ranking = (
        Output(get_session(), options.output)
        .publish({"last_answer": answer.ranking})
        .read("last_answer")
    )
    top_ranked = (
        ranking
        if options.show is None
        else ranking.where(ranking["rank"] <= options.show)
    )
    print(*top_ranked.columns, sep="\t")
    for row in top_ranked.orderBy("rank").toLocalIterator():
        print(*map(_format_cell, row), sep="\t")
    return 0


def _format_cell(value: object) -> str:
    return (
        ""
        if value is None
        else (
            f"{value:.3f}" if isinstance(value, float) else " ".join(str(value).split())
        )
    )


def _run_query(options: argparse.Namespace) -> None:
    """Publish the result of a named query as a table of that name."""
    output = Output(get_session(), options.output)
    with output.update() as update:
        update.replace(
            options.name,
            QUERIES[options.name](output.spark, options.input),
            options.file_format,
        )
    _print_tables(output)


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


def _list_tables(options: argparse.Namespace) -> None:
    """List the current table locations and the superseded folders in an output folder."""
    output = Output(get_session(), options.output)
    _print_tables(output)
    for path in output.superseded():
        print(f"superseded\t{path}")


def _print_tables(output: Output) -> None:
    for name in output.names:
        print(name, *output.locations(name), sep="\t")
