"""Numbers from the feed's text readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# or a bare fraction such as '.5'.  No exponent, no thousands separators.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

POLLUTANT_COLUMNS = ("so2Value", "coValue", "o3Value", "no2Value", "pm10Value")
POLLUTANT_NAMES = ("so2", "co", "o3", "no2", "pm10")


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def decimal_value(text: Column | str) -> Column:
    """The reading as a double: trimmed text parsed as a plain decimal.

    The feed's '-' placeholder, empty text, null and any other text give null.
    """
    t = strip_space(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
