"""Row-level expressions built from Spark's built-in functions.

Each helper takes and returns Spark SQL expression strings, so it works the same way in
``selectExpr``, ``where`` and ``spark.sql``, and needs only one JVM call regardless of its length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods that do not accept them, such as ``agg``."""
    return [expr(expression) for expression in expressions]
