"""Applying Python text functions to a column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def map_text(function: Callable[[bytes], object], kind: T.DataType, text: Column) -> Column:
    """``function`` of the UTF-8 bytes of a text column, row by row.

    Only this column travels to Python; every other column of the row stays
    in the JVM. Null text is passed as empty. A struct result is given as a
    dict of its fields.
    """
    arrow = to_arrow_type(kind)

    def over_batch(texts: pa.Array) -> pa.Array:
        return pa.array([function(x.as_py() or b"") for x in texts], type=arrow)

    return F.arrow_udf(over_batch, kind)(text.cast("binary"))
