"""Helpers for the label sets of metric samples. Results are independent of map entry order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_label(name: str) -> Column:
    """Return a label's value from the ``labels`` column, or null if it is absent."""
    return F.try_element_at("labels", F.lit(name))


def sorted_label_entries(labels: Column | str = "labels") -> Column:
    """Return the labels as an array of entries sorted by name, suitable for grouping, comparison and hashing."""
    return F.sort_array(F.map_entries(labels))


def format_label_set(entries: Column | str) -> Column:
    """Format label entries as comma-separated ``name=value`` pairs."""
    return F.array_join(
        F.transform(entries, lambda entry: F.concat_ws("=", entry.key, entry.value)),
        ",",
    )
