"""Jobs that publish review summaries for downstream analysis."""

from pyspark.sql.functions import col

from platewise.corpus import Corpus, self_cleaning
from platewise.functions.labels import NEGATIVE
from platewise.operators.features import get_top_weighted_terms
from platewise.operators.mentions import explode_foods
from platewise.operators.sketches import build_reach_sketches
from platewise.operators.themes import MAX_ITERATIONS, RESTARTS, assign_themes
from platewise.placement import materialize
from platewise.sources.outputs import Output


@self_cleaning
def find_complaint_themes(
    corpus: Corpus,
    output_dir: str,
    themes: int = 8,
    starts: int = RESTARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> Output:
    """Cluster negative reviews and publish `complaints` (theme assignments) and `themes` (sizes and top terms)."""
    negative_vectors = corpus.vocabulary.vectorize(
        corpus.cleaned.where(col("true_label") == NEGATIVE)
    )
    clustered = materialize(
        assign_themes(negative_vectors, themes, corpus.seed, starts, max_iterations)
    )
    return Output(corpus.spark, output_dir).publish(
        {
            "complaints": clustered.select("review_id", "theme", "distance"),
            "themes": get_top_weighted_terms(clustered, corpus.vocabulary, "theme"),
        }
    )


def sketch_food_reach(corpus: Corpus, output_dir: str) -> Output:
    """Publish `reach_sketches`, used to count the distinct restaurants serving a dish over any set of months."""
    return Output(corpus.spark, output_dir).publish(
        {"reach_sketches": build_reach_sketches(explode_foods(corpus.mentioning()))}
    )
