"""Validation and similarity expressions for name embeddings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from exposurelink.vocabulary import VECTOR_SIZE


def is_valid_vector(vector: Column | str, size: int = VECTOR_SIZE) -> Column:
    """Check whether the vector has exactly ``size`` elements, all finite and not all zero."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        (F.size(vector) == size)
        & all_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def cosine(left: Column, right: Column, size: int = VECTOR_SIZE) -> Column:
    """Compute cosine similarity in double precision. Returns null if either vector is invalid."""

    def dot(a: Column, b: Column) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    similarity = F.try_divide(
        dot(left, right), F.sqrt(dot(left, left) * dot(right, right))
    )
    return F.when(
        is_valid_vector(left, size) & is_valid_vector(right, size), similarity
    )
