"""Storage-agnostic DataFrame transformations and fitted models."""
