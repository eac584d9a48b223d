"""Scalar column functions; all run inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label cleaning: '/' and '\' become '-', '[' becomes '(' and ']' becomes ')'.
CLEAN_FROM = "/\\[]"
CLEAN_TO = "--()"

# Batch label of a load time, e.g. data_process_20250131_Hs09-05 (UTC, minute precision).
BATCH_LABEL_FORMAT = "'data_process_'yyyyMMdd'_Hs'HH-mm"


def clean_text(col: Column) -> Column:
    """Replace slashes by '-' and square brackets by round ones; nothing else changes."""
    return F.translate(col, CLEAN_FROM, CLEAN_TO)


def flatten_for_csv(col: Column) -> Column:
    """Any value as one-line text: NULL becomes '', each CR and each LF one space."""
    return F.translate(F.coalesce(col.cast("string"), F.lit("")), "\r\n", "  ")


def batch_label(ts: Column) -> Column:
    """Name of the load batch a timestamp falls in (session time zone must be UTC)."""
    return F.date_format(ts, BATCH_LABEL_FORMAT)


def half_up_pct(count: Column, total: Column) -> Column:
    """100 * count / total rounded half up to one decimal, in exact integer arithmetic.

    floor((2000 * count + total) / (2 * total)) / 10, so 1 of 3 gives 33.3 and
    1 of 8 gives 12.5.
    """
    numerator = F.lit(2000) * count.cast("long") + total.cast("long")
    denominator = F.lit(2) * total.cast("long")
    tenths = (numerator - F.pmod(numerator, denominator)) / denominator
    return (tenths / F.lit(10.0)).cast("double")
