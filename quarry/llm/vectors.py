"""Which rows hold usable vectors, and moving vectors between Spark and numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def to_matrix(values) -> np.ndarray:
    """A column of equally long vectors as a matrix in double precision."""
    return np.array([np.asarray(v, np.float64) for v in values])
