"""Tests for model holdout accuracy, output completeness on edge-case data, and absence of data leakage."""

import numpy as np
import pytest

from nearstock.models import queries
from nearstock.models.segments import FEATURE_COLUMNS
from tests.compare import assert_rows_equal, run_duckdb_query
from tests.warehouses import generate_edge_case_tables, write_warehouse

ITEMS_SQL = """
    SELECT order_item_id, bool_or(unit_status <> 'delivered')::INT, coalesce(max(sla), 0), min(day) < DATE '2017-07-01'
    FROM dated_orders WHERE day IS NOT NULL AND unit_status IN ('delivered', 'cancelled', 'returned') GROUP BY ALL"""


@pytest.fixture(params=["sample", "large_sample"])
def realistic(request):
    return request.getfixturevalue(request.param)


def roc_auc(scores, labels):
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    return (
        (
            np.searchsorted(negatives, positives, "left")
            + np.searchsorted(negatives, positives, "right")
        ).mean()
        / 2
        / len(negatives)
    )


def log_loss(probabilities, labels):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_return_risk_outperforms_base_rate_and_sla_baselines(spark, realistic):
    items = np.array(sorted(run_duckdb_query(realistic, ITEMS_SQL, "dated_orders")))
    training = items[items[:, 3] == 1]
    holdout = items[items[:, 3] == 0]
    predictions = np.array(
        sorted(queries.return_risk_model(spark, realistic).collect())
    )
    assert np.array_equal(predictions[:, :2], holdout[:, :2])
    labels = predictions[:, 1]
    risk_scores = predictions[:, 2]
    assert log_loss(risk_scores, labels) < log_loss(training[:, 1].mean(), labels)
    assert roc_auc(risk_scores, labels) > roc_auc(holdout[:, 2], labels)


def test_return_risk_has_no_target_leakage(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    holdout_rows = [
        row
        for row in tables["order_unit"]
        if 20170701 <= (row["approve_date_key"] or 0) < 20171000
    ]

    def predict_risks(status):
        relabelled_rows = [
            {**row, "order_item_id": row["order_item_id"] + 1000, "unit_status": status}
            for row in holdout_rows
        ]
        location = write_warehouse(
            tmp_path / status,
            **{**tables, "order_unit": tables["order_unit"] + relabelled_rows}
        )
        return (
            queries.return_risk_model(spark, location, output=location)
            .drop("failed")
            .collect()
        )

    expected = predict_risks("delivered")
    assert len(expected) > 50
    assert all(0 < risk < 1 for _, risk in expected)
    assert_rows_equal(predict_risks("returned"), expected)
    assert (tmp_path / "returned" / queries.RISK_MODEL / "metadata").is_dir()


def test_demand_forecast_outperforms_last_week_baseline(spark, realistic):
    last_week, actual, forecast = np.array(
        queries.weekly_demand_forecast(spark, realistic).drop("sku").collect()
    ).T
    assert np.abs(forecast - actual).sum() < np.abs(last_week - actual).sum()


def test_demand_forecast_covers_all_products_without_target_leakage(
    spark, messy, tmp_path
):
    statement = """
        SELECT sku, coalesce(sum(quantity) FILTER (day BETWEEN '2017-08-27' AND '2017-09-02'), 0),
               coalesce(sum(quantity) FILTER (day BETWEEN '2017-09-03' AND '2017-09-09'), 0)
        FROM dated_orders WHERE sku <> '' AND unit_status NOT IN ('created', 'cancelled', 'on_hold')
        GROUP BY sku HAVING min(day) < '2017-09-03'"""
    result_df = queries.weekly_demand_forecast(spark, messy)
    assert_rows_equal(
        result_df.filter("forecast_units >= 0").drop("forecast_units"),
        run_duckdb_query(messy, statement, "dated_orders"),
    )
    history_rows = [
        row
        for row in generate_edge_case_tables(seed=1)["order_unit"]
        if (row["approve_date_key"] or 0) < 20170903
    ]
    history_only_df = queries.weekly_demand_forecast(
        spark, write_warehouse(tmp_path, order_unit=history_rows)
    )
    assert_rows_equal(
        history_only_df.drop("actual_units"), result_df.drop("actual_units").collect()
    )


def test_lead_time_model_outperforms_median_baseline(spark, realistic):
    statement = """
        SELECT median(updated - initiated) FROM dated_po_lines
        WHERE line_status = 'completed' AND updated >= initiated AND updated < '2017-04-01'"""
    [(median,)] = run_duckdb_query(realistic, statement, "dated_po_lines")
    _, observed, predicted = np.array(
        queries.lead_time_model(spark, realistic).dropna().collect()
    ).T
    assert np.abs(predicted - observed).mean() < np.abs(median - observed).mean()


def test_lead_time_model_scores_all_new_po_lines_without_target_leakage(
    spark, messy, tmp_path
):
    statement = """
        SELECT po_line_id, CASE WHEN line_status = 'completed' AND updated >= initiated THEN updated - initiated END
        FROM dated_po_lines WHERE line_status IN ('approved', 'completed') AND initiated >= '2017-04-01'"""
    result_df = queries.lead_time_model(spark, messy)
    assert_rows_equal(
        result_df.filter("predicted_days >= 0").drop("predicted_days"),
        run_duckdb_query(messy, statement, "dated_po_lines"),
    )
    tables = generate_edge_case_tables(seed=1)
    for po_line in tables["po_fact"]:
        if (po_line["updated_date_key"] or 0) >= 20170401:
            po_line["updated_date_key"] = 20171231
    delayed_df = queries.lead_time_model(spark, write_warehouse(tmp_path, **tables))
    assert_rows_equal(
        delayed_df.drop("observed_days"), result_df.drop("observed_days").collect()
    )


def test_segmentation_converges_to_compact_clusters(spark, realistic):
    rows = np.array(
        queries.pincode_segments(spark, realistic)
        .select("segment", *FEATURE_COLUMNS)
        .collect()
    )
    labels = rows[:, 0].astype(int)
    features = rows[:, 1:]
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    squared_distances = np.array(
        [
            (
                (scaled_features - scaled_features[labels == cluster].mean(axis=0)) ** 2
            ).sum(axis=1)
            for cluster in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.98
    assert (
        np.choose(labels, squared_distances).sum() <= 0.6 * (scaled_features**2).sum()
    )


def test_segment_features_on_edge_case_data(spark, messy):
    statement = """
        SELECT pincode, count(*), avg(sla), avg((unit_status = 'cancelled')::INT), avg((unit_status = 'returned')::INT)
        FROM dated_orders
        WHERE sla IS NOT NULL AND pincode IS NOT NULL AND unit_status IN ('delivered', 'cancelled', 'returned')
        GROUP BY pincode"""
    result_df = queries.pincode_segments(spark, messy).filter("segment BETWEEN 0 AND 3")
    assert_rows_equal(
        result_df.drop("segment"), run_duckdb_query(messy, statement, "dated_orders")
    )


@pytest.mark.parametrize("promises, used", [([0.1, 0.1, 0.1], 1), ([2.0, 2.0, 5.0], 2)])
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, promises, used
):
    location = write_warehouse(
        tmp_path,
        order_unit=[
            dict(geo_key=key, sla=sla, unit_status="delivered")
            for key, sla in enumerate(promises)
        ],
        geo_dim=[dict(geo_key=key, pincode=str(key)) for key in range(3)],
    )
    assert (
        queries.pincode_segments(spark, location).select("segment").distinct().count()
        == used
    )
