"""Registry of named queries, built from the public functions of the other modules in this package."""

import inspect

from platewise.plans import (
    dishes,
    evaluation,
    features,
    learning,
    loading,
    rankings,
    reports,
    sentiment,
    streams,
)

QUERIES = {
    name: function
    for module in (
        loading,
        sentiment,
        features,
        learning,
        evaluation,
        dishes,
        rankings,
        reports,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
