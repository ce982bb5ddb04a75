"""Distance functions for vectors stored as arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _l2_norm(F.zip_with(left, right, lambda x, y: x - y))


def distance_to_box(point: Column, low: Column, high: Column) -> Column:
    """Return the minimum distance from a point to the bounding box with corners ``low`` and ``high``."""
    return _l2_norm(
        F.transform(
            point, lambda x, axis: F.greatest(low[axis] - x, x - high[axis], F.lit(0.0))
        )
    )


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
