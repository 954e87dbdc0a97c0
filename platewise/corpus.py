"""A folder of input tables, with the models built from its word lists and the features fitted to its reviews."""

import logging
from collections.abc import Callable
from copy import copy
from functools import cached_property, reduce, wraps
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from platewise.functions.arrays import with_columns_once
from platewise.operators.cleaning import TextCleaner
from platewise.operators.features import MAX_TERMS, Vocabulary
from platewise.operators.labelling import (
    SEED,
    fold_column,
    filter_labelled,
    split_column,
    with_true_label,
)
from platewise.operators.mentions import FoodTagger, explode_foods
from platewise.operators.polarity import PolarityModel
from platewise.operators.scorecards import filter_has_restaurant
from platewise.operators.searches import FoodResolver
from platewise.operators.valence import ValenceModel
from platewise.placement import (
    Result,
    map_concurrently,
    collect_word_list,
    short_lived_results,
    repartition_if_small,
    store,
)
from platewise.sources.folders import Folder
from platewise.sources.schemas import InvalidInputError
from platewise.sources.starter_lists import WORD_LISTS, load_starter_list
from platewise.sources.tables import conform_to_schema, read_table
from platewise.sources.word_checks import validate_word_list

log = logging.getLogger(__name__)

Enricher = Callable[[DataFrame], DataFrame]
_FEATURES = ("cleaned", "vocabulary", "vectors")


class Corpus:
    """Connects the operators to stored tables. Each component is built lazily and cached.

    `max_terms` is the vocabulary size, `seed` seeds the train/test split, and `whole_words` prevents dishes from
    matching inside longer words. A DataFrame passed under a table's name, such as `reviews=...`, overrides the
    stored table; it is read several times, so `materialize` it if it is expensive to compute.

    A word list that is neither passed nor stored raises an error, so a misnamed file cannot silently change scores.
    The built-in starter lists are used as a fallback only if `starter_lists` is set or there are no word lists at all.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_terms: int = MAX_TERMS,
        seed: int = SEED,
        whole_words: bool = False,
        starter_lists: bool = False,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.max_terms = max_terms
        self.seed = seed
        self.whole_words = whole_words
        self.starter_lists = starter_lists
        self._given = {name: conform_to_schema(df, name) for name, df in tables.items()}
        self._tables: dict[str, DataFrame] = {}
        self._describe: Enricher = lambda reviews: reviews.drop("review", "posted_at")
        self._beside_features: tuple[str, ...] = ()

    def table(self, name: str) -> DataFrame:
        """Return an input table, validated against its schema. Word lists also have their values validated."""
        if name not in self._tables:
            self._tables[name] = validate_word_list(self._source(name), name)
        return self._tables[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Load and validate several input tables concurrently."""
        return map_concurrently(self.spark, self.table, names)

    def _source(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self._is_stored(name):
            return read_table(self.spark, self.folder, name)
        message = f"{self.folder} has no table {name}"
        if name not in WORD_LISTS or not Folder(self.spark, self.folder).exists(""):
            raise InvalidInputError(message)
        if not self.starter_lists:
            if others := [
                other
                for other in WORD_LISTS
                if other in self._given or self._is_stored(other)
            ]:
                raise InvalidInputError(
                    f"{message}, only {', '.join(others)}; import it, or ask for the starter lists"
                )
            log.warning(
                "%s has no word lists, so the built-in %s is used", self.folder, name
            )
        return load_starter_list(self.spark, name)

    def _is_stored(self, name: str) -> bool:
        return name not in self._given and Folder(self.spark, self.folder).exists(
            f"{name}.parquet"
        )

    def fingerprint(self, name: str) -> str:
        """Hash the names and total size of a table's files, without reading any rows."""
        size = (
            Folder(self.spark, self.folder).size(f"{name}.parquet")
            if self._is_stored(name)
            else 0
        )
        return sha256(
            repr((size, sorted(self._source(name).inputFiles()))).encode()
        ).hexdigest()

    def digests(self, *word_lists: str) -> dict[str, str]:
        """Return a digest of each word list's entries, independent of row order and source."""

        def hash_rows(name: str, entries: DataFrame) -> DataFrame:
            return entries.select(
                lit(name).alias("list"), xxhash64(to_json(struct("*"))).alias("hash")
            )

        hashes = reduce(
            DataFrame.union, map(hash_rows, word_lists, self.tables(*word_lists))
        )
        checksums = dict(
            hashes.groupBy("list")
            .agg(F.sum(col("hash").cast("decimal(28,0)")))
            .collect()
        )
        return {name: str(checksums.get(name, 0)) for name in word_lists}

    def carrying(self, enrich: Enricher, *passthrough_cols: str) -> "Corpus":
        """Return a copy whose `cleaned` table includes the columns that `enrich` derives from the raw text.

        A single pass over the text then serves the lexicon models, vocabulary, training and prediction, with no
        join needed. `enrich` should drop `review` unless it is needed downstream. Columns listed in
        `passthrough_cols` are also stored in `vectors`.
        """
        self.prepare("texts", "cleaner", "valence", "polarity")
        return self._changed(
            _FEATURES, _describe=enrich, _beside_features=passthrough_cols
        )

    def restricted(self, condition: Column) -> "Corpus":
        """Return a copy with the reviews filtered by `condition` and the same word lists."""
        return self.with_reviews(self.table("reviews").where(condition))

    def with_reviews(self, reviews: DataFrame) -> "Corpus":
        """Return a copy with the given reviews and the same word lists."""
        tables = self._tables | {"reviews": conform_to_schema(reviews, "reviews")}
        return self._changed(
            ("reviews", "texts", "split", "fold", *_FEATURES), _tables=tables
        )

    def tagged(self, enrich: Enricher) -> "Corpus":
        """Return a copy whose `texts` table includes the columns added by `enrich`."""
        return self._changed(_FEATURES, texts=enrich(self.texts))

    def _changed(self, invalidated: tuple[str, ...], **overrides) -> "Corpus":
        clone = copy(self)
        clone.__dict__ = {
            name: value for name, value in vars(self).items() if name not in invalidated
        } | overrides
        return clone

    def prepare(self, *components: str) -> "Corpus":
        """Build the named components concurrently instead of sequentially on first use."""
        map_concurrently(
            self.spark, lambda component: getattr(self, component), components
        )
        return self

    def has_built(self, component: str) -> bool:
        """Return whether a component is already built and cached."""
        return component in vars(self)

    @cached_property
    def reviews(self) -> DataFrame:
        """The reviews with their `true_label`."""
        return with_true_label(self.table("reviews"))

    @cached_property
    def texts(self) -> DataFrame:
        """The same rows as `reviews`, partitioned for text processing."""
        return repartition_if_small(self.reviews, "review_id")

    @cached_property
    def cleaner(self) -> TextCleaner:
        return TextCleaner(*self.tables("stop_words", "lemmas"))

    @cached_property
    def valence(self) -> ValenceModel:
        return ValenceModel(*self.tables("valence_lexicon", "rule_words"))

    @cached_property
    def polarity(self) -> PolarityModel:
        return PolarityModel(*self.tables("polarity_lexicon", "rule_words"))

    @cached_property
    def tagger(self) -> FoodTagger:
        return FoodTagger(self.table("food_keywords"), self.whole_words)

    @cached_property
    def resolver(self) -> FoodResolver:
        return FoodResolver(self.table("food_keywords"))

    @cached_property
    def name_rules(self) -> list[tuple[str, str]]:
        """The (long form, short form) replacements for restaurant names, in order."""
        rules = collect_word_list(self.table("name_rules")).sort_by("rule_order")
        return [(rule["long_form"], rule["short_form"]) for rule in rules.to_pylist()]

    @cached_property
    def split(self) -> Column:
        """The expression that assigns each review to the train or test set."""
        return split_column(self.reviews, seed=self.seed)

    @cached_property
    def fold(self) -> Column:
        """The expression that assigns each review to a cross-validation fold."""
        return fold_column(self.reviews)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The reviews with `clean_review` in place of the raw text, materialized once."""
        return store(self._describe(self.cleaner.clean(self.texts)))

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary fitted on all reviews, including unrated ones."""
        return Vocabulary.fit(self.cleaned, self.max_terms)

    @cached_property
    def vectors(self) -> DataFrame:
        """Each review's id, rating, label and `features`, materialized once without the text."""
        columns = [
            "review_id",
            "rating",
            "true_label",
            *self._beside_features,
            "features",
        ]
        return store(self.vocabulary.vectorize(self.cleaned).select(*columns))

    def folded_vectors(self) -> DataFrame:
        """Return the feature vectors of the labelled reviews, with their cross-validation `fold`."""
        self.prepare("vectors", "fold")
        return filter_labelled(self.vectors).withColumn("fold", self.fold)

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add the scores and labels of both lexicon models to any table or stream with a `review` column."""
        self.prepare("valence", "polarity")
        raw_scores = with_columns_once(
            reviews, {"_sum": self.valence.reading(), "_means": self.polarity.reading()}
        )
        return self.polarity.conclude(
            self.valence.conclude(raw_scores, "_sum"), "_means"
        )

    def tagger_for(self, food: str | None) -> FoodTagger:
        """Return a tagger that matches only the given dish."""
        return FoodTagger(
            self.table("food_keywords").where(col("food") == food), self.whole_words
        )

    def mentioning(self) -> DataFrame:
        """Return the reviews that have a restaurant and mention a dish, with their `foods`."""
        self.prepare("tagger", "texts")
        return self.tagger.mentioning(filter_has_restaurant(self.texts))

    def valence_mentions(self) -> DataFrame:
        """Explode the reviews from `mentioning` to one row per `food`, with the review's valence."""
        self.prepare("valence", "tagger", "texts")
        return explode_foods(self.valence.score(self.mentioning()))

    def resolved_queries(self) -> DataFrame:
        """Return the deduplicated search queries with the dish each resolves to."""
        return self.resolver.resolve(self.table("food_queries"))


def self_cleaning(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a corpus job to delete its intermediate tables on exit, whether it succeeds or fails.

    The job runs on a shallow copy of the corpus, so it reuses components the caller has already built without
    leaving the caller with references to deleted files.
    """

    @wraps(job)
    def wrapper(corpus: Corpus, *args, **kwargs) -> Result:
        with short_lived_results(corpus.spark):
            return job(copy(corpus), *args, **kwargs)

    return wrapper
