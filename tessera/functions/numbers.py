"""Number expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nine_digits(value: Column) -> Column:
    """A double rounded to nine significant digits, so that scores which differ only
    by the order of their sums compare as equal."""
    return F.format_string("%.8e", value).cast("double")
