"""Formatting of report lines.

Reports are headerless, unquoted, tab-separated text.  The CSV writer would
quote fields and trim spaces, so lines are built as strings and written with
the text writer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def float32_text(value: Column | str) -> Column:
    """A double rounded to a 32-bit float, printed as the shortest decimal that
    reads back to it, always with a fraction or exponent: ``2.0``,
    ``1.6666666``, ``Infinity``."""
    return _col(value).cast("float").cast("string")


@pandas_udf(T.StringType())
def _six_decimals(v: pd.Series) -> pd.Series:
    # Python rounds the exact binary value half to even, which Java's
    # formatter (half up on the shortest digits) does not.
    return v.map(lambda x: None if pd.isna(x) else format(float(x), ".6f"))


def six_decimals(value: Column | str) -> Column:
    """A double with exactly six decimals, rounded half to even from its exact
    value (``4.0078125`` gives ``4.007812``).  Only report rows reach it."""
    return _six_decimals(_col(value))


def none_if_null(value: Column | str) -> Column:
    """The value as text, or ``None`` when it is null."""
    return F.coalesce(_col(value).cast("string"), F.lit("None"))


def format_row(*cols: Column | str, sep: str = "\t") -> Column:
    """Join fields into one line; nulls print as ``None``."""
    return F.concat_ws(sep, *[none_if_null(c) for c in cols])
