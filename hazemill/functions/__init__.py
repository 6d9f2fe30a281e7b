"""Column expressions that use only built-in Spark functions and are independent of session time zone and ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged, as Spark's own functions do."""
    return F.col(col) if isinstance(col, str) else col
