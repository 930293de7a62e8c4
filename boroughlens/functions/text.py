"""HTML entity decoding.

Spark has no built-in for the full HTML5 entity table, so this is the one
vectorised Python function in the library.  It runs on short header and
title strings only, in Arrow batches.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


@F.pandas_udf(T.StringType())
def html_unescape_strip(s: pd.Series) -> pd.Series:
    """Decode HTML entities, then strip outer white space (Unicode-aware)."""
    return s.map(lambda v: html.unescape(v).strip() if isinstance(v, str) else v)
