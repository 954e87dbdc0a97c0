"""The sentiment classifier: multinomial logistic regression from TF-IDF vectors to star labels."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    exp,
    lit,
    posexplode,
    sort_array,
    struct,
    unwrap_udt,
    zip_with,
)

from platewise.functions.arrays import nested_literal, eval_once
from platewise.functions.labels import LABELS, label_id, label_name
from platewise.operators.features import Vocabulary, unpack_sparse_vector
from platewise.operators.softmax import MAX_FEATURES, Problem, fit_softmax
from platewise.placement import (
    map_concurrently,
    coalesce_for_iteration,
    create_local_df,
    materialize,
    room_in_cache,
)

INTERCEPT = "(intercept)"
PROBABILITY_COLUMNS = [f"p_{label.lower()}" for label in LABELS]
MAX_ITERATIONS = 1000
TOLERANCE = 1e-4
# Approximate MLlib cache size of a review with a dozen terms. Only affects how many fits run concurrently.
CACHED_BYTES_PER_ROW = 160
# Training sets up to this size use MLlib. Both solvers minimise the same objective over all rows.
MAX_CACHED_ROWS = 200_000
_MARGINS_TYPE = "array<double>"


class TrainingSpec(NamedTuple):
    """Training settings for one model: the table `parts` to train on and the arguments of `Classifier.fit`."""

    parts: Collection[int]
    sizes: Mapping[str, int]
    c: float = 1.0
    balanced: bool = False

    @property
    def labels(self) -> list[str]:
        return [label for label in LABELS if label in self.sizes]

    @property
    def rows(self) -> int:
        return sum(self.sizes.values())

    @property
    def label_weights(self) -> list[float]:
        return [
            self.rows / (len(self.labels) * self.sizes[label]) if self.balanced else 1.0
            for label in self.labels
        ]

    @property
    def problem(self) -> Problem:
        return Problem(
            self.parts,
            dict(zip(map(LABELS.index, self.labels), self.label_weights)),
            1 / self.c,
            self.rows,
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted model. `weights` maps each label seen in training to its term weights, followed by the intercept."""

    vocabulary: Vocabulary
    weights: dict[str, list[float]]
    training_rows: int
    iterations: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        vocabulary: Vocabulary,
        c: float = 1.0,
        balanced: bool = False,
        sizes: Mapping[str, int] | None = None,
    ) -> "Classifier":
        """Fit on `(features, true_label)`, minimising `c` times the total log-loss plus half the squared term weights.

        With `balanced`, rows are weighted so that every label has the same total weight. Pass `sizes`, the row
        count per label, to avoid an extra scan.
        """
        if sizes is None:
            sizes = dict(vectors.groupBy("true_label").count().collect())
        return cls.fit_each(
            vectors, vocabulary, lit(0), [TrainingSpec([0], sizes, c, balanced)]
        )[0]

    @classmethod
    def fit_each(
        cls,
        reviews: DataFrame,
        vocabulary: Vocabulary,
        part: Column,
        specs: Sequence[TrainingSpec],
    ) -> list["Classifier"]:
        """Fit one model per spec, on the reviews whose `part` is in that spec's `parts`.

        `reviews` must have `true_label` and either `features` or `clean_review`. On a large table, all models share
        each pass over a single copy of the data. Small tables use MLlib, which needs more passes but starts faster.
        """
        num_terms = len(vocabulary.terms)
        spark = reviews.sparkSession
        trainable_specs = [spec for spec in specs if len(spec.labels) > 1]
        training = reviews.where(
            part.isin(
                sorted({part_id for spec in trainable_specs for part_id in spec.parts})
            )
        )
        has_vectors = "features" in reviews.columns
        if not trainable_specs:
            fits = []
        elif is_packed_fit(max(spec.rows for spec in trainable_specs), vocabulary):
            input_col = unwrap_udt("features") if has_vectors else col("clean_review")
            rows = training.select(
                part.alias("part"),
                label_id(col("true_label")).alias("label"),
                input_col.alias("input"),
            )
            vectorize = (
                (lambda vectors: vectors) if has_vectors else vocabulary.vectorizer()
            )
            fits = fit_softmax(
                rows,
                vectorize,
                num_terms,
                [spec.problem for spec in trainable_specs],
                TOLERANCE,
                MAX_ITERATIONS,
            )
        else:
            rows = training.withColumn("_part", part)
            if not has_vectors:
                rows = materialize(
                    vocabulary.vectorize(rows).select("features", "true_label", "_part")
                )
            fits = map_concurrently(
                spark,
                lambda spec: _fit_with_mllib(rows, num_terms, spec),
                trainable_specs,
            )

        def build_model(spec: TrainingSpec) -> "Classifier":
            labels = spec.labels
            matrix, iterations = (
                fits.pop(0)
                if len(labels) > 1
                else (np.zeros((len(labels), num_terms + 1)), 0)
            )
            return cls(
                vocabulary, dict(zip(labels, matrix.tolist())), spec.rows, iterations
            )

        return [build_model(spec) for spec in specs]

    @property
    def converged(self) -> bool:
        return self.iterations < MAX_ITERATIONS

    def classify(self, cleaned: DataFrame) -> DataFrame:
        """Like `predict`, for a table or stream that has `clean_review` instead of `features`."""
        return with_prediction(cleaned, self.margins())

    def margins(self) -> Column:
        """Compute the margin (logit) of `clean_review` for each of the `LABELS`, the expensive step of `classify`."""
        vectorize = self.vocabulary.vectorizer()
        compute_margins = _make_margin_function([self])

        @arrow_udf(_MARGINS_TYPE)
        def text_margins(texts: pa.Array) -> pa.Array:
            return compute_margins(vectorize(texts), pa.repeat(0, len(texts)))

        return text_margins("clean_review")

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add `classifier_label` and the `PROBABILITY_COLUMNS`.

        Labels unseen in training get probability 0, unless no label was seen. Ties go to the more negative label.
        """
        return predict_with_models(vectors, [self], lit(0))

    def explain(self, vectors: DataFrame, terms: int = 3) -> DataFrame:
        """Return the top contributing terms for each row's `classifier_label`, ranked by `position`.

        A term's `contribution` is its TF-IDF value times its weight for that label; only positive ones are returned.
        """
        weights = nested_literal(self.weights, "map<string,array<double>>")[
            col("classifier_label")
        ]
        entries = zip_with(
            *unpack_sparse_vector(col("features")),
            lambda index, value: struct(
                (-value * weights[index]).alias("against"), index.alias("index")
            ),
        )
        top_entries = F.slice(
            sort_array(F.filter(entries, lambda entry: entry["against"] < 0)), 1, terms
        )
        exploded = self.predict(vectors).select(
            "*", posexplode(top_entries).alias("_place", "_entry")
        )
        return exploded.select(
            *vectors.drop("features").columns,
            "classifier_label",
            (col("_place") + 1).alias("position"),
            nested_literal(self.vocabulary.terms, "array<string>")[
                col("_entry.index")
            ].alias("term"),
            (-col("_entry.against")).alias("contribution"),
        )

    def _rows(self) -> list[list[float] | None]:
        """Return the weights in `LABELS` order. If the model has no weights, every label gets zeros."""
        default_weights = (
            None if self.weights else [0.0] * (len(self.vocabulary.terms) + 1)
        )
        return [self.weights.get(label, default_weights) for label in LABELS]

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as one row per label and term, including the intercept."""
        terms = [*self.vocabulary.terms, INTERCEPT]
        rows = [
            (label, *entry)
            for label, weights in self.weights.items()
            for entry in zip(terms, weights)
        ]
        return create_local_df(spark, rows, "label string, term string, weight double")


def is_packed_fit(num_rows: int, vocabulary: Vocabulary) -> bool:
    """Return whether a fit of this size packs its own copy of the vectors, so callers need not materialize them."""
    return num_rows > MAX_CACHED_ROWS and len(vocabulary.terms) <= MAX_FEATURES


def _fit_with_mllib(
    vectors: DataFrame, terms: int, spec: TrainingSpec
) -> tuple[np.ndarray, int]:
    """Fit a model with MLlib and return its centred weights and iteration count."""
    label_index = array_position(lit(spec.labels), col("true_label")) - 1
    training = vectors.where(col("_part").isin(list(spec.parts)))
    rows = training.select(
        "features",
        label_index.alias("label"),
        lit(spec.label_weights)[label_index].alias("weight"),
    )
    # MLlib minimises the mean loss, so the penalty is divided by the number of rows.
    regression = LogisticRegression(
        family="multinomial",
        regParam=1 / (spec.c * spec.rows),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        weightCol="weight",
    )
    with room_in_cache(vectors.sparkSession, spec.rows * CACHED_BYTES_PER_ROW):
        model = regression.fit(coalesce_for_iteration(rows, spec.rows))

    matrix = np.column_stack(
        [model.coefficientMatrix.toArray()[:, :terms], model.interceptVector.toArray()]
    )
    return matrix - matrix.mean(axis=0), model.summary.totalIterations


def predict_with_models(
    vectors: DataFrame, models: Sequence[Classifier], model_index: Column
) -> DataFrame:
    """Like `Classifier.predict`, in one pass, scoring each row with the model at its zero-based `model_index`."""
    margins_udf = arrow_udf(_make_margin_function(models), _MARGINS_TYPE)
    return with_prediction(vectors, margins_udf(unwrap_udt("features"), model_index))


def with_prediction(df: DataFrame, margins: Column) -> DataFrame:
    """Add `classifier_label` and the `PROBABILITY_COLUMNS` from an array of margins in `LABELS` order."""
    scored = df.withColumn("_margins", eval_once(margins))
    exp_margins = [
        exp(col("_margins")[i] - array_max("_margins")) for i in range(len(LABELS))
    ]
    probabilities = {
        name: exp_margin / sum(exp_margins)
        for name, exp_margin in zip(PROBABILITY_COLUMNS, exp_margins)
    }
    argmax = array_position("_margins", array_max("_margins")) - 1
    return scored.withColumns(
        probabilities | {"classifier_label": label_name(argmax.cast("int"))}
    ).drop("_margins")


def _make_margin_function(
    models: Sequence[Classifier],
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build a function that maps sparse vectors and per-row model indices to margins. A null index yields null."""
    weight_tables = [model._rows() for model in models]
    num_terms = max(len(model.vocabulary.terms) for model in models)
    weights = np.zeros((len(LABELS), len(models), num_terms + 1))
    intercepts = np.full((len(models), len(LABELS)), -np.inf)
    for model_id, table in enumerate(weight_tables):
        for label, coefs in enumerate(table):
            if coefs is not None:
                (
                    weights[label, model_id, : len(coefs) - 1],
                    intercepts[model_id, label],
                ) = (coefs[:-1], coefs[-1])

    def margins(vectors: pa.Array, model_indices: pa.Array) -> pa.Array:
        indices = vectors.field("indices")
        model_ids = model_indices.fill_null(0).to_numpy()
        row_ids = np.arange(len(vectors)).repeat(
            indices.value_lengths().fill_null(0).to_numpy()
        )
        weight_indices = (
            model_ids[row_ids] * (num_terms + 1) + indices.flatten().to_numpy()
        )
        values = vectors.field("values").flatten()
        sums = [
            np.bincount(
                row_ids, values.to_numpy() * coefs.take(weight_indices), len(vectors)
            )
            for coefs in weights
        ]
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(weights)
        flat_margins = (np.column_stack(sums) + intercepts[model_ids]).ravel()
        return pa.ListArray.from_arrays(
            offsets, flat_margins, mask=model_indices.is_null()
        )

    return margins
