"""Control over how often an expression is evaluated."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(*columns: Column | str) -> Column:
    """Project named columns through a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projection's expressions once per
    reference, which re-evaluates expensive ones. It can't push a filter on a generator's output.
    """
    return F.inline(F.array(F.struct(*columns)))
