"""Text normalization used to compare names and addresses."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def email_norm(email: Column) -> Column:
    """E-mail with edge white space removed and lower-cased; NULL stays NULL."""
    return F.lower(strip_space(email))


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form, so decomposed accents equal composed ones (Arrow-batched)."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def name_key(text: Column) -> Column:
    """Name compared across records: NFC, edge white space removed, lower-cased."""
    return F.lower(strip_space(nfc(text)))
