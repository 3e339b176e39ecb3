"""Helpers to build and format short per-row lists of reasons, field names and counts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def filter_non_empty(*texts: Column) -> Column:
    """Return an array of the strings that are neither null nor empty, preserving order.

    Avoids ``array_compact``, which disables codegen for all of its child expressions.
    """
    return F.array_remove(F.array(*[F.coalesce(text, F.lit("")) for text in texts]), "")


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names whose condition is true with commas, preserving order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def format_reasons(reasons: Column | str) -> Column:
    """Format an array of reasons as a semicolon-separated string."""
    return F.array_join(reasons, "; ")


def format_counts(counts: Column | str) -> Column:
    """Format a map of counts as ``name=count; ...``, sorted by name."""
    entries = F.sort_array(F.map_entries(counts))
    return format_reasons(
        F.transform(entries, lambda e: F.concat_ws("=", e["key"], e["value"]))
    )
