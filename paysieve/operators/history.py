"""Features derived from each sender's payment history.

A sender's payments are ordered by timestamp, then id, and processed as *events*.
An event is either a payment or a summary row that aggregates earlier payments.
Summaries carry a high-volume sender's state from one slice to the next, and let a
new batch be processed incrementally without sorting the full history again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    grouping,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from paysieve.functions.clock import DAY, SECOND, floor_to_units
from paysieve.functions.payment import is_failure
from paysieve.operators.ordered import (
    SLICE_COLUMN,
    slice_groups,
    repartition_for_sort,
    with_running_sums,
)
from paysieve.operators.skew import lookup_join
from paysieve.runtime import spooled

HISTORY_INPUTS = ("id", "sender_id", "receiver_id", "status", "timestamp")
HISTORY_FEATURES = (
    "transaction_frequency",
    "transaction_time_diff",
    "sender_total_failed_transactions",
    "seconds_diff_last_failed",
)

# A state row counts a sender-receiver pair's payments or, if receiver_id is null, a sender's failures.
PAIR_KEYS = ("sender_id", "receiver_id")
HISTORY_STATE_SCHEMA = "sender_id string, receiver_id string, n long, last_at timestamp"

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def with_history(payments: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Add the ``HISTORY_FEATURES``, ``last_paid_at``, ``last_failed_at`` and ``elapsed_seconds``.

    - ``transaction_frequency``: number of earlier payments from this sender to this receiver.
    - ``transaction_time_diff``: seconds since the latest of those payments, or 0.
    - ``sender_total_failed_transactions``: the sender's failure count, including this payment.
    - ``seconds_diff_last_failed``: whole seconds since the sender's latest failure with a
      strictly earlier timestamp, modulo one day, or 0.

    ``tie_breakers`` are additional sort columns for rows with the same timestamp and id.
    """
    return _apply_history_windows(_to_events(payments), tie_breakers)


def with_incremental_history(
    past_payments: DataFrame, new_payments: DataFrame
) -> DataFrame:
    """Add history features to ``new_payments``, matching ``with_history`` over both inputs.

    Only senders with new payments are processed, and everything before a sender's first new
    payment is aggregated into one summary per receiver. The inputs must not share any ids.
    """
    first_new_times = new_payments.groupBy("sender_id").agg(
        F.min(unix_micros("timestamp")).alias("_resume_at")
    )
    sender_history = lookup_join(
        past_payments.select(*HISTORY_INPUTS), first_new_times, ["sender_id"], ["id"]
    )
    id_if_interleaved = when(col("_at") >= col("_resume_at"), col("id")).alias("id")
    by_pair = _to_events(sender_history).groupBy(
        "sender_id", "receiver_id", id_if_interleaved
    )
    summaries = by_pair.agg(*_event_summary_aggregates())
    return _apply_history_windows(
        spooled(
            _to_events(new_payments).unionByName(summaries, allowMissingColumns=True)
        )
    )


def with_history_from_state(state: DataFrame, payments: DataFrame) -> DataFrame:
    """Like ``with_history``, for payments later than all those aggregated in ``state``."""
    is_pair_row = col("receiver_id").isNotNull()
    last_at_micros = unix_micros("last_at")
    summaries = state.where("n > 0").select(
        *PAIR_KEYS,
        last_at_micros.alias("_at"),
        when(is_pair_row, col("n")).alias("_payments"),
        when(~is_pair_row, col("n")).alias("_failures"),
        when(~is_pair_row, last_at_micros).alias("_failed_at"),
    )
    return _apply_history_windows(
        spooled(_to_events(payments).unionByName(summaries, allowMissingColumns=True))
    )


def history_state_deltas(payments: DataFrame) -> DataFrame:
    """Return each payment's increments to its pair-level and sender-level state."""
    timestamp = col("timestamp")
    is_failed = is_failure()
    return _to_state_rows(
        payments, (lit(1), timestamp), (is_failed, when(is_failed, timestamp))
    )


def update_history_state(state: DataFrame, payments: DataFrame) -> DataFrame:
    """Return ``state`` updated with ``payments``."""
    by_pair = state.unionByName(history_state_deltas(payments)).groupBy(*PAIR_KEYS)
    return by_pair.agg(F.sum("n").alias("n"), F.max("last_at").alias("last_at"))


def roll_back_history_state(state: DataFrame, latest_payments: DataFrame) -> DataFrame:
    """Reconstruct the state from before ``latest_payments``, using their history features.

    ``latest_payments`` must have the ``with_history`` columns and, for each of its senders,
    contain every payment from some timestamp onwards.
    """
    prior_failures = col("sender_total_failed_transactions") - is_failure().cast("long")
    prior_states = _to_state_rows(
        latest_payments,
        (col("transaction_frequency"), col("last_paid_at")),
        (prior_failures, col("last_failed_at")),
    )
    by_pair = state.unionByName(prior_states).groupBy(*PAIR_KEYS)
    return by_pair.agg(F.min(struct("n", "last_at")).alias("first")).select(
        *PAIR_KEYS, "first.*"
    )


def find_failure_streaks(payments: DataFrame, min_length: int = 2) -> DataFrame:
    """Return one row per streak of a sender's consecutive failures, with the payment that ended it."""
    ends_streak = (~is_failure()).cast("int")
    streak_rows = with_running_sums(
        payments,
        ["sender_id"],
        ["timestamp", "id"],
        {"ended": ends_streak},
        previous={"follows_failure": is_failure()},
    ).where(is_failure() | expr("follows_failure IS NOT FALSE"))
    failure = when(is_failure(), struct("timestamp", "id"))
    streaks = streak_rows.groupBy("sender_id", col("ended") - ends_streak).agg(
        F.min(failure).alias("first"),
        F.max(failure["timestamp"]).alias("ended_at"),
        count(failure).alias("n_failures"),
        F.min(when(~is_failure(), struct("timestamp", "id", "fraud"))).alias("next"),
    )
    micros_to_next = unix_micros("next.timestamp") - unix_micros("ended_at")
    return streaks.where(col("n_failures") >= min_length).select(
        "sender_id",
        col("first.id").alias("first_id"),
        col("first.timestamp").alias("started_at"),
        "ended_at",
        "n_failures",
        col("next.id").alias("next_id"),
        col("next.fraud").alias("next_fraud"),
        (micros_to_next / SECOND).alias("seconds_to_next"),
    )


def _to_state_rows(
    payments: DataFrame,
    pair_state: tuple[Column, Column],
    sender_state: tuple[Column, Column],
) -> DataFrame:
    state_structs = [
        struct(
            receiver.alias("receiver_id"),
            n.cast("long").alias("n"),
            last_at.alias("last_at"),
        )
        for receiver, (n, last_at) in (
            (col("receiver_id"), pair_state),
            (lit(None), sender_state),
        )
    ]
    return payments.select("sender_id", inline(array(*state_structs)))


def _to_events(payments: DataFrame) -> DataFrame:
    event_micros = unix_micros("timestamp")
    is_failed = is_failure()
    return payments.withColumns(
        {
            "_at": event_micros,
            "_payments": lit(1),
            "_failures": is_failed.cast("int"),
            "_failed_at": when(is_failed, event_micros),
            "_is_payment": lit(True),
        }
    )


def _event_summary_aggregates() -> list[Column]:
    """Return aggregates that combine a group of events into one summary event."""
    return [
        F.max("_at").alias("_at"),
        F.sum("_payments").alias("_payments"),
        F.sum("_failures").alias("_failures"),
        F.max("_failed_at").alias("_failed_at"),
    ]


def _apply_history_windows(
    events: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Apply the sender and pair windows, which share one shuffle, and drop the summary rows."""
    order_by = ["_at", "id", *tie_breakers]
    n_rows = events.count()
    sliced = slice_groups(events, ["sender_id"], order_by, n_rows=n_rows)
    rows = sliced.rows
    if sliced.split_rows is not None:
        rows = rows.unionByName(
            _prior_slice_summaries(sliced.split_rows), allowMissingColumns=True
        )

    sender_window = Window.partitionBy("sender_id", SLICE_COLUMN)
    running_window = sender_window.orderBy(*order_by).rowsBetween(
        _UNBOUNDED_PRECEDING, Window.currentRow
    )
    prior_time_window = sender_window.orderBy("_at").rangeBetween(
        _UNBOUNDED_PRECEDING, -1
    )
    pair_window = Window.partitionBy("sender_id", SLICE_COLUMN, "receiver_id")
    prior_pair_window = pair_window.orderBy(*order_by).rowsBetween(
        _UNBOUNDED_PRECEDING, -1
    )
    windowed = (
        repartition_for_sort(rows, ["sender_id", SLICE_COLUMN], n_rows)
        .withColumn("_failures", F.sum("_failures").over(running_window))
        .withColumn("_failed_at", F.max("_failed_at").over(prior_time_window))
        .withColumns(
            {
                "_payments": F.sum("_payments").over(prior_pair_window),
                "_paid_at": F.max("_at").over(prior_pair_window),
            }
        )
        .where("_is_payment")
    )
    event_micros = col("_at")
    micros_since_failure = event_micros - coalesce("_failed_at", event_micros)
    return windowed.withColumns(
        {
            "transaction_frequency": coalesce("_payments", lit(0)),
            "transaction_time_diff": (event_micros - coalesce("_paid_at", event_micros))
            / SECOND,
            "sender_total_failed_transactions": col("_failures"),
            "seconds_diff_last_failed": floor_to_units(
                micros_since_failure % DAY, SECOND
            ),
            "last_paid_at": timestamp_micros("_paid_at"),
            "last_failed_at": timestamp_micros("_failed_at"),
            "elapsed_seconds": floor_to_units(micros_since_failure, SECOND),
        }
    ).drop(
        SLICE_COLUMN,
        "_at",
        "_payments",
        "_paid_at",
        "_failures",
        "_failed_at",
        "_is_payment",
    )


def _prior_slice_summaries(events: DataFrame) -> DataFrame:
    """For each slice, summarize the preceding slices: one row for the sender and one per pair.

    Summaries have a null id, so they sort before the slice's own events. Slices that start at
    the same timestamp contain only that timestamp, so their failures add to the running count
    but are not treated as strictly earlier than one another.
    """
    sender_keys = ["sender_id", SLICE_COLUMN]
    pair_keys = ["sender_id", SLICE_COLUMN, "receiver_id"]
    slice_totals = events.groupingSets([sender_keys, pair_keys], *pair_keys).agg(
        (grouping("receiver_id") == 0).alias("of_pair"),
        F.min("_at").alias("begins"),
        *_event_summary_aggregates(),
    )
    group_window = Window.partitionBy("sender_id", "receiver_id", "of_pair")
    prior_slice_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        _UNBOUNDED_PRECEDING, -1
    )
    prior_time_window = group_window.orderBy("begins").rangeBetween(
        _UNBOUNDED_PRECEDING, -1
    )
    is_pair_row = col("of_pair")
    return slice_totals.select(
        *pair_keys,
        when(is_pair_row, F.max("_at").over(prior_slice_window)).alias("_at"),
        when(is_pair_row, F.sum("_payments").over(prior_slice_window)).alias(
            "_payments"
        ),
        when(~is_pair_row, F.sum("_failures").over(prior_slice_window)).alias(
            "_failures"
        ),
        when(~is_pair_row, F.max("_failed_at").over(prior_time_window)).alias(
            "_failed_at"
        ),
    ).where("_payments > 0 OR _failures > 0")
