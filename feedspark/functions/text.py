"""Column transforms behind the web forms: greetings, temperature, text flip.

Each is a native Spark expression, so whole tables of submissions are answered
inside whole-stage code generation with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two greeting variants of the greeting forms: (prefix, suffix).
GREETING_EXCLAIM = ("Hello! ", "!!")
GREETING_PLAIN = ("Hello ", "!!")

# Weather-form wording.
MORNING = "Good Morning"
EVENING = "Good Evening"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def template_text(text: Column | str, prefix: str, suffix: str) -> Column:
    """prefix + text + suffix; a null text gives null."""
    return F.concat(F.lit(prefix), _col(text), F.lit(suffix))


def conditional_message(name: Column | str, is_morning: Column | str, temp: Column | str) -> Column:
    """'Good Morning' or 'Good Evening', then ' {name}! It is {temp} degrees today'.

    A false or null flag means evening.  The temperature is written as the
    column's own value (a whole number for an integer column); a null name or
    temperature gives a null message.
    """
    hello = F.when(_col(is_morning), F.lit(MORNING)).otherwise(F.lit(EVENING))
    return F.concat(
        hello, F.lit(" "), _col(name), F.lit("! It is "), _col(temp).cast("string"), F.lit(" degrees today")
    )


def fahrenheit_to_celsius(temp: Column | str) -> Column:
    """(temp - 32) * 5 / 9 rounded to two decimals, halves away from zero."""
    return F.round((_col(temp) - F.lit(32)) * F.lit(5) / F.lit(9), 2).cast("double")


def reverse_text(text: Column | str) -> Column:
    """Text with its Unicode code points in reverse order."""
    return F.reverse(_col(text))
