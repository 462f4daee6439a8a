"""Vector arithmetic on fixed-length array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product, unrolled because Spark has no codegen for higher-order functions."""
    return F.expr(" + ".join(f"`{left}`[{k}] * `{right}`[{k}]" for k in range(length)))
