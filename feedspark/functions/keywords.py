"""Search keyword normal form.

Users type the same keyword with stray or doubled spaces, in upper or title
case, and in decomposed Hangul (NFD).  Two keywords match when their normal
forms are equal: Unicode NFC, white space trimmed, inner white-space runs made
one space, lower case.

Spark SQL has no Unicode normalisation function, so the normal form is an
Arrow-batched pandas UDF.  Jobs apply it after pre-aggregating by the raw
keyword, so it sees each distinct raw keyword of a group once rather than
every log row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def normal_form(text: str) -> str:
    """Plain-Python normal form of one keyword."""
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFC", text)).strip().lower()


def hangul_pattern(text: str) -> str:
    """Regex for all canonically equal spellings of Hangul text: each syllable whole, or split into letters."""
    spellings = []
    for syllable in unicodedata.normalize("NFC", text):
        letters = unicodedata.normalize("NFD", syllable)
        forms = {unicodedata.normalize("NFC", letters[:k]) + letters[k:] for k in range(1, len(letters) + 1)}
        spellings.append(f"(?:{'|'.join(sorted(forms))})")
    return "".join(spellings)


@F.pandas_udf(T.StringType())
def _normal_form_udf(keywords: pd.Series) -> pd.Series:
    return keywords.map(normal_form, na_action="ignore")


def normalize_keyword(keyword: Column | str) -> Column:
    """Column expression giving the normal form of a keyword column."""
    return _normal_form_udf(F.col(keyword) if isinstance(keyword, str) else keyword)


def normal_form_key(keyword: Column | str) -> Column:
    """Normal form as a join key: never null (a null keyword maps to '', which no group holds).

    A non-nullable key keeps Spark from inferring a not-null filter on the
    UDF's result and pushing it below the pre-aggregation, where it would run
    the UDF once per log row.
    """
    return F.coalesce(normalize_keyword(keyword), F.lit(""))
