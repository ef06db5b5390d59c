"""Confusion matrix counts and the metrics derived from the tn, fp, fn and tp columns.

Fraud is the positive class. Metrics with a zero denominator evaluate to 0.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, when

from paysieve.functions.arithmetic import safe_divide

DEFAULT_THRESHOLD = 0.5

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def apply_threshold(
    score: Column,
    threshold: Column | float = DEFAULT_THRESHOLD,
    *,
    inclusive: bool = False
) -> Column:
    """Return 1 if the score exceeds the threshold (or equals it, if ``inclusive``), else 0.

    Use ``inclusive`` for tuned thresholds, which are themselves observed scores.
    """
    return (score >= threshold if inclusive else score > threshold).cast("int")


def _is_in_cell(cell: str) -> Column:
    label, prediction = CONFUSION_CELLS[cell]
    return (col("fraud") == label) & (col("fraud_predicted") == prediction)


def confusion_cell_name() -> Column:
    """Return each row's confusion matrix cell, based on ``fraud`` and ``fraud_predicted``."""
    return coalesce(*[when(_is_in_cell(cell), cell) for cell in CONFUSION_CELLS])


def confusion_counts() -> list[Column]:
    """Return aggregate expressions that count the rows in each of the four cells."""
    return [count_if(_is_in_cell(cell)).alias(cell) for cell in CONFUSION_CELLS]


def cell_rate(cell: str, other_cell: str) -> Column:
    """Return the ratio ``cell / (cell + other_cell)``."""
    return safe_divide(col(cell), col(cell) + col(other_cell))


def sensitivity() -> Column:
    """Return the true positive rate (recall): the fraction of fraudulent payments detected."""
    return cell_rate("tp", "fn")


def specificity() -> Column:
    """Return the true negative rate: the fraction of legitimate payments not flagged."""
    return cell_rate("tn", "fp")


def precision() -> Column:
    """Return the fraction of flagged payments that are fraudulent."""
    return cell_rate("tp", "fp")


def f_score(
    beta: int = 1, *, hits: str = "tp", misses: str = "fn", alarms: str = "fp"
) -> Column:
    """Return the F-beta score, weighting a false negative ``beta**2`` times a false positive."""
    weighted_tp = (1 + beta**2) * col(hits)
    return safe_divide(weighted_tp, weighted_tp + beta**2 * col(misses) + col(alarms))
