"""Streaming jobs for users' food search queries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number, window

from platewise.corpus import Corpus
from platewise.operators.ranking import get_top_restaurants, build_valence_ranking
from platewise.operators.scorecards import compute_valence_scores
from platewise.operators.searches import answer
from platewise.operators.sessions import SESSION_KEY, compute_session_updates
from platewise.placement import materialize
from platewise.sources.outputs import Output, Update
from platewise.streaming import runner
from platewise.streaming.runner import TriggerConfig, read_input_stream

RANKING = "valence_ranking"
DEMAND = "food_demand"
SESSIONS = "sessions"


def answer_queries(
    corpus: Corpus, output_dir: str, pace: TriggerConfig = TriggerConfig()
) -> Output:
    """Append each query's top restaurant from `valence_ranking` to `live_answers`, building the ranking if missing."""
    output = Output(corpus.spark, output_dir)
    if RANKING not in output:
        output.publish(
            {
                RANKING: build_valence_ranking(
                    compute_valence_scores(corpus.valence_mentions())
                )
            }
        )
    resolved = corpus.resolver.resolve(read_input_stream(corpus, "food_queries", pace))
    answers = answer(resolved, get_top_restaurants(output.read(RANKING), places=1))
    columns = ["query_id", "status", "food", "restaurants_found", "restaurant", "score"]
    return runner.append("live_answers", answers.select(*columns), output, pace)


def food_demand(
    corpus: Corpus, output_dir: str, pace: TriggerConfig = TriggerConfig()
) -> Output:
    """Maintain `food_demand`: query counts per dish in 24-hour windows that slide every six hours (UTC)."""
    resolved = corpus.resolver.resolve(
        read_input_stream(corpus, "food_queries", pace)
    ).where(col("food").isNotNull())
    windows = resolved.groupBy(window("asked_at", "24 hours", "6 hours"), "food").agg(
        count("*").alias("queries")
    )
    counts = windows.select(
        col("window.start").alias("window_start"), "food", "queries"
    )
    output = Output(corpus.spark, output_dir)
    key = ["window_start", "food"]
    position = row_number().over(
        Window.partitionBy("window_start").orderBy(desc("queries"), "food")
    )

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        """Re-rank and upsert only the windows that received new queries."""
        if DEMAND in output:
            changes = materialize(batch_df)
            unchanged = output.read(DEMAND, changes.select("window_start")).join(
                changes, key, "left_anti"
            )
            batch_df = changes.unionByName(unchanged.drop("position"))
        update.upsert(DEMAND, batch_df.withColumn("position", position), key)

    return runner.run(DEMAND, counts, write_batch, output, pace, mode="update")


def search_sessions(
    corpus: Corpus, output_dir: str, pace: TriggerConfig = TriggerConfig()
) -> Output:
    """Maintain `sessions`: each identified user's queries, split into sessions by gaps of over 30 minutes."""
    output = Output(corpus.spark, output_dir)
    resolved = corpus.resolver.resolve(
        read_input_stream(corpus, "food_queries", pace).where(
            col("user_id").isNotNull()
        )
    )

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        fetch_sessions = output.fetcher(SESSIONS) if SESSIONS in output else None
        update.upsert(
            SESSIONS,
            compute_session_updates(fetch_sessions, batch_df),
            SESSION_KEY,
            keep="queries > 0",
        )

    return runner.run(SESSIONS, resolved, write_batch, output, pace)
