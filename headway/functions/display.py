"""Display formatting for report tables: numbers, list text and colour scales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour scale of the report's trip-volume column: white at 0, medium sea green at 1,
# light grey for a missing value.
SCALE_LOW = "#FFFFFF"
SCALE_HIGH = "#3CB371"
SCALE_MISSING = "#D3D3D3"


def with_thousands(col: str | Column) -> Column:
    """Integer text with a comma every three digits and no decimals: '1,234,567'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, 0)


def list_text(col: str | Column, sep: str = ", ") -> Column:
    """List entries joined by ``sep`` in list order; a NULL list gives ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.array_join(F.transform(c, lambda x: x.cast("string")), sep), F.lit(""))


def min_max_scaled(value: Column, lo: Column, hi: Column) -> Column:
    """(value - lo) / (hi - lo); 0 when the range is zero, NULL when value is NULL."""
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.try_divide((value - lo).cast("double"), (hi - lo).cast("double")), F.lit(0.0))
    )


def _channel(hex_colour: str, i: int) -> int:
    return int(hex_colour[1 + 2 * i : 3 + 2 * i], 16)


def scale_colour(scaled: Column, low: str = SCALE_LOW, high: str = SCALE_HIGH, missing: str = SCALE_MISSING) -> Column:
    """'#RRGGBB' interpolated linearly from ``low`` (0) to ``high`` (1), rounding half up."""
    chans = []
    for i in range(3):
        c0, c1 = _channel(low, i), _channel(high, i)
        chans.append(F.floor(F.lit(float(c0)) + scaled * F.lit(float(c1 - c0)) + F.lit(0.5)).cast("int"))
    return F.when(scaled.isNull(), F.lit(missing)).otherwise(F.format_string("#%02X%02X%02X", *chans))
