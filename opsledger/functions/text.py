"""Text helpers that need code points.

Spark has no built-in that sums the code points of a string, and splitting a long text
into one string per character allocates an object per character. `code_point_sum` runs in
an Arrow-batched pandas UDF: each text is encoded to UTF-32 once and summed with numpy.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def code_point_total(text: str | None) -> int | None:
    """Sum of the Unicode code points of `text` (NULL for NULL)."""
    if text is None:
        return None
    return int(np.frombuffer(text.encode("utf-32-le"), dtype="<u4").sum(dtype=np.int64))


@pandas_udf(LongType())
def code_point_sum(texts: pd.Series) -> pd.Series:
    """Sum of the code points of each text."""
    return pd.Series([code_point_total(t) for t in texts], dtype="Int64")
