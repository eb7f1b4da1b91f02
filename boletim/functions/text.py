"""Text normalisation of place names.

Spark SQL has no Unicode normalisation function, so composing decomposed
names (NFC) runs as an Arrow-batched pandas UDF.  Callers apply it to small
frames (one row per place or per distinct name), never to the raw panel.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def nfc_trim(column: Column | str) -> Column:
    """Trim spaces and compose Unicode (NFC)."""
    c = F.col(column) if isinstance(column, str) else column
    return _nfc(F.trim(c))
