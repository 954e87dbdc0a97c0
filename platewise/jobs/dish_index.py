"""Precomputed ranking totals, partitioned by dish so that search queries do not scan the reviews.

The totals are independent of the model weights, so one index supports any blend.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, sort_array, xxhash64

from platewise.corpus import Corpus
from platewise.jobs.annotation import ANNOTATED, get_or_create_annotations
from platewise.operators.mentions import explode_foods
from platewise.operators.scorecards import (
    filter_has_restaurant,
    aggregate_totals_with_snippet,
)
from platewise.sources.dictionary import usable_terms
from platewise.sources.lexicons import DICTIONARY
from platewise.sources.outputs import Output

log = logging.getLogger(__name__)

# Partition by a hash of the dish name, since the name itself may be too long or invalid as a directory name.
PARTITION_KEY = "food_key"


def index_dishes(corpus: Corpus, output_dir: str) -> Output:
    """Store totals per dish and restaurant to serve search queries, annotating the reviews first if needed."""
    output = get_or_create_annotations(corpus, output_dir)
    DishIndex(corpus, output).build()
    return output


class DishIndex:
    """Index of the annotated reviews in an output directory. Each dish matching mode has a separate index.

    A metadata table stored alongside the totals records each dish's search terms, the version of the annotated table
    that was indexed, and the restaurant count. A dish's totals are stale only if its terms or that version have
    changed, so editing other dictionary entries does not trigger a rebuild when the dish is queried.
    """

    def __init__(self, corpus: Corpus, output: Output):
        self._corpus, self._output = corpus, output
        self.totals_table = (
            "whole_word_dish_totals" if corpus.whole_words else "dish_totals"
        )
        self.contents_table = f"{self.totals_table}_contents"

    def build(self) -> None:
        """Scan the annotated reviews once and publish the totals and metadata for all dishes."""
        mentions = explode_foods(
            self._corpus.tagger.mentioning(
                filter_has_restaurant(self._output.read(ANNOTATED))
            )
        )
        totals = aggregate_totals_with_snippet(mentions).withColumn(
            PARTITION_KEY, xxhash64("food")
        )
        with self._output.update() as update:
            restaurant_counts = (
                update.replace_partitioned(self.totals_table, totals, by=PARTITION_KEY)
                .groupBy("food")
                .count()
            )
            metadata = self._wanted().join(
                restaurant_counts.toDF("food", "restaurants_found"), "food", "left"
            )
            update.replace(self.contents_table, metadata.fillna(0))

    def restaurants_found(self, food: str) -> int:
        """Return the number of ranked restaurants for a dictionary dish, building the index if missing or stale."""
        if (restaurant_count := self._listed(food)) is None:
            log.info(
                "%s does not cover %r as it is now, so the annotated reviews are read",
                self.totals_table,
                food,
            )
            self.build()
            restaurant_count = self._listed(food)
        return restaurant_count

    def totals(self, food: str) -> DataFrame:
        """Return the stored `aggregate_totals_with_snippet` rows for one dish, reading only its partition."""
        matches_food = (col(PARTITION_KEY) == xxhash64(lit(food))) & (
            col("food") == food
        )
        return (
            self._output.read(self.totals_table).where(matches_food).drop(PARTITION_KEY)
        )

    def _wanted(self) -> DataFrame:
        """Return the terms and annotation version that an up-to-date index would record for each dish."""
        (location,) = self._output.locations(ANNOTATED)
        version = lit(location.rpartition("/")[2]).alias("annotation")
        return self._corpus.table(DICTIONARY).select(
            "food", sort_array(usable_terms()).alias("terms"), version
        )

    def _listed(self, food: str) -> int | None:
        if self.contents_table not in self._output:
            return None
        expected = self._wanted().where(col("food") == food)
        entries = (
            self._output.read(self.contents_table)
            .join(broadcast(expected), expected.columns)
            .collect()
        )
        return entries[0].restaurants_found if entries else None
