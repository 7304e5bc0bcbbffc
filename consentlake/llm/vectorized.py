"""Arrow functions as column expressions."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import functions as F


def arrow_column(function: Callable[..., pa.Array], returns: str) -> Callable:
    """Make a column expression of a function on Arrow arrays.

    Marked nondeterministic, so that no filter or field access on its result makes the
    optimizer run it a second time.
    """
    return F.arrow_udf(function, returns).asNondeterministic()
