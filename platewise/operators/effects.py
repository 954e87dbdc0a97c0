"""Decomposition of review sentiment into restaurant effects and dish effects.

The model is `valence = overall mean + restaurant effect + dish effect`, fitted by ridge regression. Given the
dish effects, each restaurant's effect depends only on its own rows. Eliminating it leaves one equation per dish,
which conjugate gradient solves in a few passes; only one value per dish is collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from platewise.functions.arrays import nested_literal, total
from platewise.placement import collect_word_list, create_local_df, materialize

TOLERANCE = 1e-5


def fit_effects(scores: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Fit restaurant and dish effects to the output of `compute_valence_scores`.

    Returns one row per restaurant and one per dish, with `kind`, `name`, `n`, `overall_mean` and `effect`.
    """
    spark = scores.sparkSession
    pair_totals = materialize(
        scores.select(
            "food",
            "restaurant",
            col("reviews_found").alias("n"),
            col("valence_sum").cast("double"),
        )
    )
    sums = [F.sum("n").alias("n"), F.sum("valence_sum").alias("valence_sum")]
    foods = collect_word_list(pair_totals.groupBy("food").agg(*sums)).sort_by("food")
    names = foods["food"].to_pylist()
    counts = foods["n"].to_numpy()
    valence_sums = foods["valence_sum"].to_numpy()
    mean = float(valence_sums.sum() / max(counts.sum(), 1))

    indexed = pair_totals.join(
        broadcast(create_local_df(spark, enumerate(names), "dish int, food string")),
        "food",
    )
    menu = collect_list(struct("dish", col("n").alias("mentions"))).alias("menu")
    restaurants = materialize(indexed.groupBy("restaurant").agg(*sums, menu))
    centred_sum = col("valence_sum") - mean * col("n")

    def weighted_menu_sum(dish_values: np.ndarray) -> Column:
        values = nested_literal(dish_values.tolist(), "array<double>")
        return total(
            transform("menu", lambda item: item["mentions"] * values[item["dish"]])
        )

    def sum_restaurant_effects(restaurant_total: Column) -> np.ndarray:
        """Sum the restaurant effects implied by `restaurant_total` for each dish, weighted by mentions."""
        effects = restaurants.select(
            (restaurant_total / (col("n") + penalty)).alias("effect"), "menu"
        )
        by_dish = (
            effects.select("effect", inline("menu"))
            .groupBy("dish")
            .agg(expr("sum(effect * mentions)"))
        )
        return np.array([value for _, value in sorted(by_dish.collect())])

    dish_effects = _solve_conjugate_gradient(
        multiply=lambda effects: (counts + penalty) * effects
        - sum_restaurant_effects(weighted_menu_sum(effects)),
        target=valence_sums - mean * counts - sum_restaurant_effects(centred_sum),
        diagonal=counts + penalty,
        # No eigenvalue is below the penalty, so this residual bounds the error of every effect by TOLERANCE.
        max_residual=TOLERANCE * penalty,
    )
    dish_rows = [
        ("food", name, n, mean, effect)
        for name, n, effect in zip(names, counts, dish_effects)
    ]
    dishes = create_local_df(
        spark,
        dish_rows,
        "kind string, name string, n bigint, overall_mean double, effect double",
    )
    restaurant_effect = (centred_sum - weighted_menu_sum(dish_effects)) / (
        col("n") + penalty
    )
    return dishes.union(
        restaurants.select(
            lit("restaurant"), "restaurant", "n", lit(mean), restaurant_effect
        )
    )


def _solve_conjugate_gradient(
    multiply: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    max_residual: float,
) -> np.ndarray:
    """Solve a positive definite system using only matrix-vector products, preconditioned by `diagonal`."""
    solution, residual = np.zeros(len(target)), target
    direction = residual / diagonal
    while np.linalg.norm(residual) > max_residual:
        product = multiply(direction)
        weighted_norm_sq = residual @ (residual / diagonal)
        step = weighted_norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / weighted_norm_sq * direction
        )
    return solution
