"""Canonicalize restaurant names so that spelling variants are not ranked as separate restaurants."""

import logging

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from platewise.corpus import Corpus, self_cleaning
from platewise.operators.names import build_name_mapping, renamed
from platewise.placement import create_local_df
from platewise.sources.outputs import Output

log = logging.getLogger(__name__)

MAPPING = "name_mapping"
UNIFIED = "unified_reviews"
COUNTS = "renaming_counts"


@self_cleaning
def unify_names(corpus: Corpus, output_dir: str) -> Output:
    """Publish `unified_reviews` with one canonical name per restaurant, plus `name_mapping` and `renaming_counts`.

    All reviews are kept, and only the restaurant name may change. The table can replace `reviews` in any other job.
    """
    reviews = corpus.table("reviews")
    output = Output(corpus.spark, output_dir)
    with output.update() as update:
        mapping = update.replace(MAPPING, build_name_mapping(reviews))
        total_count = update.replace(UNIFIED, renamed(reviews, mapping)).count()
        count_if_renamed = when(col("restaurant") != col("unified_name"), col("n"))
        named_count, renamed_count = (
            mapping.agg(F.sum("n"), F.sum(count_if_renamed)).fillna(0).first()
        )
        counts = (total_count, renamed_count, total_count - named_count)
        update.replace(
            COUNTS,
            create_local_df(
                corpus.spark, [counts], "reviews long, renamed long, nameless long"
            ),
        )
    log.info("of %d reviews, %d were renamed and %d have no name", *counts)
    return output
