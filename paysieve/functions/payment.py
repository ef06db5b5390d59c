"""Row-level features derived from a payment's raw columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dayofmonth,
    signum,
    weekday,
    when,
)

from paysieve.functions.arithmetic import safe_divide
from paysieve.functions.clock import reference_pension_date, utc_date, utc_hour
from paysieve.schema import STATUS_FAILED, STATUS_SUCCEEDED

PENSION_AGE = 67
UNKNOWN_CODE = -1

_INT_MAX = 2**31 - 1


def is_failure() -> Column:
    """Return whether ``status`` equals ``STATUS_FAILED``, using a null-safe comparison."""
    return col("status").eqNullSafe(STATUS_FAILED)


def status_code() -> Column:
    """Encode ``status`` as 0 for failed, 1 for succeeded and -1 for anything else."""
    status = col("status")
    return (
        when(status == STATUS_FAILED, 0)
        .when(status == STATUS_SUCCEEDED, 1)
        .otherwise(UNKNOWN_CODE)
    )


def fee_ratio() -> Column:
    """Return the ratio of bank fees to amount, or 0 if the amount is 0."""
    return safe_divide(col("bankfees"), col("amount"))


def age_gap() -> Column:
    """Return sender age minus receiver age, clamping extreme values to avoid integer overflow."""
    age_diff = col("sender_age").cast("long") - col("receiver_age")
    return coalesce(age_diff.try_cast("int"), (signum(age_diff) * _INT_MAX).cast("int"))


def calendar_features(pension_age: int = PENSION_AGE) -> dict[str, Column]:
    """Return date and time features, including days since the pension pay date for pensioners."""
    timestamp = col("timestamp")
    date = utc_date(timestamp)
    pension_date = reference_pension_date(date)
    is_pension = when(col("sender_age") >= pension_age, 1).otherwise(0)
    return {
        "hour": utc_hour(timestamp),
        "weekday": weekday(date),
        "day": dayofmonth(date),
        "is_pension": is_pension,
        "pension_pay_day": pension_date,
        "pensionpaid_transaction_days_diff": (datediff(date, pension_date) - 1)
        * is_pension,
    }
