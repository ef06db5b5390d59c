"""Tests for the feature table against hand-calculated values."""

import pytest
from pyspark.sql.functions import col, lit

from paysieve.functions.payment import age_gap
from paysieve.operators import lookup
from paysieve.operators.cleaning import fill_nulls
from paysieve.operators.features import FeatureState, build_feature_table
from paysieve.operators.history import with_history
from paysieve.operators.scaling import Scaler
from paysieve.operators.statistics import (
    StatisticsConfig,
    fit_statistics,
    with_global_zscores,
    with_group_zscores,
)
from paysieve.plans import feature_tables
from paysieve.plans.feature_tables_sql import BUILD_TRAINING_TABLE, ENCODE_BATCH_FLOWS
from paysieve.runtime import create_local_table
from paysieve.schema import STATUS_FAILED, FEATURE_COLUMNS, STATUS_SUCCEEDED
from paysieve.sources.storage import MissingOutputError
from paysieve.sources.tables import read_payments
from tests.support import (
    assert_same_rows,
    create_df,
    make_payment,
    read_csv_files,
    run_sql,
    parse_utc,
)

INPUT_COLUMNS = (
    "sender_id",
    "receiver_id",
    "amount",
    "status",
    "flowname",
    "sender_age",
    "fraud",
)
CASES = {
    "e1": ("2024-05-13 10:00:00.0", "A", "X", 100.0, STATUS_FAILED, "f1", 70, 0),
    "e2": ("2024-05-13 10:00:30.5", "A", "X", 100.0, STATUS_SUCCEEDED, "f1", 70, 1),
    "e3": ("2024-05-14 10:00:05.9", "A", "X", 200.0, STATUS_SUCCEEDED, "f2", 70, 1),
    "e4": ("2024-06-01 08:00:00.0", "A", "Y", 0.0, STATUS_FAILED, "f2", 70, 0),
    "e5": ("2024-06-01 08:00:00.0", "A", "Y", 50.0, STATUS_SUCCEEDED, "f2", 70, 0),
    "e6": ("2024-06-02 12:00:00.0", "B", "A", 5000.0, STATUS_FAILED, "f1", 67, 0),
    "e7": ("2024-10-05 09:00:00.0", "B", "Y", 80.0, STATUS_SUCCEEDED, "f1", 67, 0),
    "e8": ("2024-05-22 18:00:00.0", "C", "Y", 60.0, "other", "f9", 66, 0),
    "e9": ("2024-05-22 18:00:00.0", "D", "Y", 90.0, STATUS_FAILED, "f1", 80, 0),
}
EXPECTED_FEATURES = {
    "transaction_frequency": [0, 1, 2, 0, 1, 0, 0, 0, 0],
    "transaction_time_diff": [0, 30.5, 86_375.4, 0, 0, 0, 0, 0, 0],
    "sender_total_failed_transactions": [1, 1, 1, 2, 2, 1, 1, 0, 1],
    "seconds_diff_last_failed": [0, 30, 5, 79_200, 79_200, 0, 75_600, 0, 0],
    "pensionpaid_transaction_days_diff": [22, 22, 23, 41, 41, 12, 15, 0, 31],
    "amount_outlier": [0, 0, 1, 0, 0, 1, 0, 0, 0],
    "fee_per_transaction": [0.1, 0.1, 0.05, 0, 0.2, 0.002, 0.125, 1 / 6, 1 / 9],
    "status": [0, 1, 1, 0, 1, 0, 1, -1, 0],
    "flowname": [0, 0, 1, 1, 1, 0, 0, -1, 0],
    "flow_fraud_rate": [0.2, 0.2, 1 / 3, 1 / 3, 1 / 3, 0.2, 0.2, 0, 0.2],
}


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        make_payment(
            payment_id,
            timestamp=parse_utc(timestamp),
            bankfees=10.0,
            **dict(zip(INPUT_COLUMNS, values, strict=True)),
        )
        for payment_id, (timestamp, *values) in CASES.items()
    ]
    return create_df(spark, rows)


@pytest.fixture(scope="module")
def case_features(spark, cases):
    dictionary = create_local_table(
        spark, [("f1", 0), ("f2", 1)], "flowname string, flow_code int"
    )
    return build_feature_table(cases, dictionary).toPandas().sort_values("id")


@pytest.mark.parametrize("column", EXPECTED_FEATURES)
def test_feature_matches_expected_values(case_features, column):
    assert case_features[column].tolist() == pytest.approx(EXPECTED_FEATURES[column])


def test_fitted_state_transforms_unseen_values_without_labels(spark, cases):
    unseen_df = create_df(
        spark, [make_payment("new", sender_age=33, flowname="unseen", amount=161.0)]
    )
    features = FeatureState.fit(cases).transform(with_history(unseen_df.drop("fraud")))
    assert features.columns == [name for name in FEATURE_COLUMNS if name != "fraud"]
    row = features.first()
    assert (row.flowname, row.flow_fraud_rate) == (-1, pytest.approx(2 / 9))
    assert (row.amount_zscore_sender_age, row.amount_outlier) == (0, 1)


def test_features_match_sql_when_lookups_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_SUMMARY_ROWS", 0)
    features = build_feature_table(fill_nulls(read_payments(spark, awkward_dir)))
    assert_same_rows(features, run_sql(awkward_dir, BUILD_TRAINING_TABLE))


def test_statistics_support_custom_columns(cases):
    config = StatisticsConfig(
        ("sender_age", "amount"), ("fraud",), (("sender_age", "fraud"),)
    )
    stats = fit_statistics(cases, config)
    scored_df = with_group_zscores(
        with_global_zscores(cases, stats, config), stats, config
    )
    rows = scored_df.toPandas().set_index("id")
    assert rows.index[rows.sender_age_outlier == 1].tolist() == ["e9"]
    assert rows.fraud_zscore["e2"] == pytest.approx((1 - 2 / 9) / rows.fraud.std())
    nonfraud_ages = rows.sender_age[rows.fraud == 0]
    expected = (80 - nonfraud_ages.mean()) / nonfraud_ages.std()
    assert rows.sender_age_zscore_fraud[["e9", "e2"]].tolist() == pytest.approx(
        [expected, 0]
    )


def test_empty_input_returns_empty_feature_table(cases):
    assert build_feature_table(cases.where("amount < 0")).count() == 0


def test_age_gap_does_not_overflow_on_extreme_ages(spark):
    df = create_df(spark, [make_payment("a", sender_age=2**31 - 1, receiver_age=-5)])
    assert df.select(age_gap()).first()[0] == 2**31 - 1


def test_scaler_centres_constant_column_without_scaling(spark, tmp_path):
    df = spark.range(7, numPartitions=3).select(
        col("id").alias("x"), lit(0.1).alias("flat")
    )
    Scaler.fit(df, ["x", "flat"]).save(spark, f"{tmp_path}/scaler")
    batch_df = create_local_table(spark, [(7, 2.1)], "x long, flat double")
    scaled_df = Scaler.load(spark, f"{tmp_path}/scaler").scaled_vectors(batch_df, [])
    assert scaled_df.first().features == pytest.approx([2.0, 2.0])


def test_training_table_is_written_with_reusable_flow_dictionary(
    spark, awkward_dir, tmp_path
):
    feature_tables.build_training_table(spark, awkward_dir, str(tmp_path))
    features = read_csv_files(tmp_path / "v000001" / "features")
    assert tuple(features.columns) == FEATURE_COLUMNS
    assert (
        len(features)
        == spark.read.parquet(f"{tmp_path}/v000001/payments").count()
        == 300
    )
    encoded_df = feature_tables.encode_batch_flows(
        spark, awkward_dir, dictionary_dir=str(tmp_path)
    )
    assert_same_rows(encoded_df, run_sql(awkward_dir, ENCODE_BATCH_FLOWS))


def test_missing_state_error_names_the_artifact(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingOutputError, match="flow dictionary"):
        feature_tables.transform_new_batch(
            spark, awkward_dir, dictionary_dir=str(tmp_path)
        )
    with pytest.raises(MissingOutputError, match="feature state"):
        feature_tables.frozen_feed_features(spark, awkward_dir, state_dir=str(tmp_path))
