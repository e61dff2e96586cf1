"""Unicode normalization, the one text step Spark has no built-in for.

It runs as an Arrow-batched pandas UDF.  Executors may not have this package
installed, so the module is pickled by value and its function travels with
the task.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Each string in Unicode normal form C; NULL stays NULL."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
