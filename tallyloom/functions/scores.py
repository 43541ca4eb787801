"""Column expressions for classification labels, predictions and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [epsilon, 1 - epsilon] so that the loss is always finite.
PROBABILITY_EPSILON = 1e-7


def binarize_label(outcome: Column, positive_label: str | int) -> Column:
    """Return 1 where the outcome equals ``positive_label`` and 0 otherwise, including for null."""
    return outcome.eqNullSafe(positive_label).cast("int")


def apply_threshold(
    probability: Column, threshold: float, *, inclusive: bool
) -> Column:
    """Return 1 above the threshold (or at it, if ``inclusive``) and 0 otherwise. Null and NaN return null."""
    is_positive = probability >= threshold if inclusive else probability > threshold
    return F.when(~F.isnan(probability), is_positive.cast("int"))


def argmax_class(values: Column | str) -> Column:
    """Return the zero-based index of an array's largest element, using the first index on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def cross_entropy(true_class_probability: Column) -> Column:
    """Return the loss for one prediction: the negative natural log of the clipped true-class probability."""
    lower_clipped = F.greatest(true_class_probability, F.lit(PROBABILITY_EPSILON))
    return -F.log(F.least(lower_clipped, F.lit(1 - PROBABILITY_EPSILON)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_finite_vector(values: Column | str, size: int) -> Column:
    """Return true where the array contains exactly ``size`` elements, all finite."""
    is_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    return ((F.array_size(values) == size) & is_finite).eqNullSafe(True)
