"""Tests for the ML models: accuracy on held-out data and no leakage into training."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.sql.functions import datediff, desc, expr, lit

from loadbay.models import outliers, prices
from loadbay.models.screens import learn_screens, run_screens
from loadbay.models.volume import forecast_daily_rows
from loadbay.queries import learned
from loadbay.schemas import CUSTOMERS, SALES_FEED
from loadbay.sources.tables import read_table, read_tables
from loadbay.sources.warehouse import Warehouse
from tests.builders import table
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.runs import parametrize_runs


@parametrize_runs(learned.learned_price_imputation)
def test_price_imputation_estimates_positive_price_for_every_valid_sale(run, database):
    assert_matches_sql(
        run.result.drop("precio_estimado"),
        database,
        """SELECT idventa, fecha, idcanal, idproducto, precio FROM venta
           WHERE outlier = 1 AND precio > 0 AND idproducto IS NOT NULL AND fecha >= '2020-04-01'""",
    )
    assert all(0 < price < math.inf for price in run.result.values("precio_estimado"))


@parametrize_runs(learned.learned_price_imputation, on=["small", "medium", "large"])
def test_price_model_error_is_at_most_half_of_list_price_baseline(run, database):
    list_price_sql = "SELECT idproducto, min(precio)::DOUBLE AS p FROM producto GROUP BY 1 HAVING p > 0"
    list_prices = dict(database.sql(list_price_sql).fetchall())
    sales = [row for row in collect_sorted_rows(run.result) if row[3] in list_prices]
    model_error = mean(abs(row[5] / float(row[4]) - 1) for row in sales)
    baseline_error = mean(abs(list_prices[row[3]] / float(row[4]) - 1) for row in sales)
    assert model_error <= baseline_error / 2


def test_saved_price_model_ignores_prices_on_or_after_cutoff(
    spark, tmp_path, small_dir
):
    sales_df, products_df = read_tables(spark, small_dir, "venta", "producto")
    cutoff = date(2020, 4, 1)
    inflated_df = sales_df.withColumn(
        "precio", expr(f"IF(fecha >= '{cutoff}', precio + 99, precio)")
    )
    estimates = []
    for name, history_df in {"plain": sales_df, "inflated": inflated_df}.items():
        prices.train(
            Warehouse(spark, str(tmp_path / name)), history_df, products_df, cutoff
        )
        reopened = Warehouse(spark, str(tmp_path / name))
        estimates.append(
            prices.estimate_prices(reopened, sales_df.drop("precio"), products_df)
        )
    assert_rows(estimates[0], collect_sorted_rows(estimates[1]))


def test_price_model_prefers_sales_history_and_falls_back_to_list_price(
    spark, warehouse
):
    product_rows = [
        {"idproducto": key, "precio": Decimal(100 if key < 8 else 200)}
        for key in range(11)
    ]
    products_df = table(spark, "producto", product_rows)
    sales_df = table(spark, "venta", [{"idproducto": key} for key in range(11)] * 3)
    prices.train(
        warehouse, sales_df.where("idproducto < 10"), products_df, date(2021, 2, 1)
    )
    estimates_df = prices.estimate_prices(warehouse, sales_df, products_df)
    estimates = dict(collect_sorted_rows(estimates_df["idproducto", "precio_estimado"]))
    assert estimates == pytest.approx(
        {**dict.fromkeys(range(10), 100), 10: 200}, rel=0.01
    )


TOWN_CENTROIDS_SQL = """
SELECT idlocalidad, avg(latitud), avg(longitud) FROM cliente
WHERE latitud <> 0 AND longitud <> 0 AND idlocalidad <> 0 AND fecha_alta < '2019-01-01' GROUP BY 1
"""
CUSTOMERS_TO_LOCATE_SQL = """
FROM cliente
WHERE latitud <> 0 AND longitud <> 0 AND (idlocalidad = 0 OR fecha_alta >= '2019-01-01')
"""


@parametrize_runs(learned.learned_locality_imputation)
def test_locality_imputation_assigns_known_town_to_every_geocoded_customer(
    run, database
):
    passthrough = run.result.drop("idlocalidad_estimada")
    assert_matches_sql(
        passthrough,
        database,
        f"SELECT idcliente, idlocalidad {CUSTOMERS_TO_LOCATE_SQL}",
    )
    known_towns = {row[0] for row in database.sql(TOWN_CENTROIDS_SQL).fetchall()}
    assert set(run.result.values("idlocalidad_estimada")) <= known_towns


@parametrize_runs(learned.learned_locality_imputation, on=["medium", "large"])
def test_locality_accuracy_is_comparable_to_nearest_centroid_baseline(run, database):
    centroids = {
        town: position
        for town, *position in database.sql(TOWN_CENTROIDS_SQL).fetchall()
    }
    positions = database.sql(
        f"SELECT idcliente, latitud::DOUBLE, longitud::DOUBLE {CUSTOMERS_TO_LOCATE_SQL}"
    )
    nearest_town = {
        customer: min(
            centroids,
            key=lambda town, point=position: math.dist(centroids[town], point),
        )
        for customer, *position in positions.fetchall()
    }
    labelled_rows = [
        row for row in collect_sorted_rows(run.result) if row[1] in centroids
    ]
    accuracy = mean(town == estimate for _, town, estimate in labelled_rows)
    assert (
        accuracy
        >= mean(town == nearest_town[customer] for customer, town, _ in labelled_rows)
        - 0.02
    )


@parametrize_runs(learned.learned_daily_volume)
def test_forecast_covers_every_day_of_december(run, database):
    forecast = collect_sorted_rows(run.result)
    counts = dict(
        database.sql(
            "SELECT fecha, count(*) FROM venta_novedades GROUP BY 1"
        ).fetchall()
    )
    days = [date(2020, 12, day) for day in range(1, 32)]
    assert [row[:2] for row in forecast] == [(day, counts.get(day, 0)) for day in days]
    assert all(0 <= row[2] < math.inf for row in forecast)


@parametrize_runs(learned.learned_daily_volume, on=["medium", "large"])
def test_forecast_outperforms_overall_and_recent_mean_baselines(run, database):
    baselines = database.sql("""SELECT count(*) / (DATE '2020-12-01' - min(fecha)),
               count(*) FILTER (fecha >= '2020-11-03') / 28
           FROM venta_novedades WHERE fecha < '2020-12-01'""")
    forecast = collect_sorted_rows(run.result)
    forecast_mae = mean(abs(actual - predicted) for _, actual, predicted in forecast)
    for baseline in baselines.fetchall()[0]:
        assert forecast_mae < mean(abs(actual - baseline) for _, actual, _ in forecast)


def test_forecast_period_does_not_leak_into_training(spark, medium_dir):
    feed_df = read_table(spark, medium_dir, "venta_novedades")
    period = date(2020, 12, 1), date(2020, 12, 31)
    expected_df = forecast_daily_rows(
        feed_df.where("fecha < '2020-12-01'"), "fecha", *period
    )
    assert_rows(
        forecast_daily_rows(feed_df, "fecha", *period), collect_sorted_rows(expected_df)
    )


def test_forecast_trend_includes_oldest_history(spark):
    forecast_date = date(2021, 1, 4)
    days_df = spark.range(1, 1051).selectExpr(
        f"date_sub(DATE '{forecast_date}', int(id)) AS day"
    )
    early_peak_df = days_df.union(
        days_df.where(datediff(lit(forecast_date), "day") > 840)
    )
    flat_forecast, declining_forecast = (
        forecast_daily_rows(df, "day", forecast_date, forecast_date)
        .first()
        .expected_rows
        for df in (days_df, early_peak_df)
    )
    assert flat_forecast == pytest.approx(1) and declining_forecast < 0.999


@parametrize_runs(learned.learned_outlier_score)
def test_outlier_model_scores_every_held_out_sale(run, database):
    assert_matches_sql(
        run.result.drop("score"),
        database,
        """SELECT idventa, fecha, idproducto, precio, cantidad, outlier
           FROM venta WHERE year(fecha) > 2019""",
    )
    assert all(0 <= score <= 1 for score in run.result.values("score"))


@parametrize_runs(learned.learned_outlier_score, on=["medium", "large"])
def test_outlier_scores_meet_roc_auc_threshold(run):
    scored_rows = collect_sorted_rows(run.result.select("outlier", "score"))
    inlier_scores = sorted(score for flag, score in scored_rows if flag == 1)
    doubled_ranks = [
        bisect_left(inlier_scores, s) + bisect_right(inlier_scores, s)
        for flag, s in scored_rows
        if flag == 0
    ]
    assert mean(doubled_ranks) / (2 * len(inlier_scores)) >= 0.9


def test_saved_outlier_model_gives_same_score_for_single_row_and_batch(
    spark, warehouse, medium_dir
):
    sales_df, products_df = read_tables(spark, medium_dir, "venta", "producto")
    outliers.train(warehouse, sales_df.where("fecha < '2020-01-01'"), products_df)
    reopened = Warehouse(spark, warehouse.root)
    unlabelled_df = sales_df.drop("outlier")
    single_score_df = outliers.score(
        reopened, unlabelled_df.orderBy(desc("cantidad")).limit(1), products_df
    )
    assert single_score_df.first().score > 0.5
    assert set(collect_sorted_rows(single_score_df)) <= set(
        collect_sorted_rows(outliers.score(reopened, unlabelled_df, products_df))
    )


@parametrize_runs(learned.learned_quality_screens)
def test_screen_results_cover_every_column_with_exact_null_counts(run, database):
    results = run.result.table.to_pylist()
    assert {(row["table_name"], row["column_name"]) for row in results} == {
        *[("venta_novedades", name) for name in [*SALES_FEED, "dias_entrega"]],
        *[("cliente_novedades", name) for name in CUSTOMERS],
    }
    for row in results:
        feed = database.table(row["table_name"])
        assert row["n_rows"] == len(feed)
        assert row["rule"].startswith("not learned") == (row["screen"] == "none")
        if row["screen"] == "null" and row["column_name"] in (
            "idventa",
            "idcanal",
            "telefono",
        ):
            assert row["n_failed"] == len(feed.filter(f"{row['column_name']} IS NULL"))


@parametrize_runs(learned.learned_quality_screens, on=["medium"])
def test_unseen_or_rare_products_fail_value_screen(run, database):
    rare_products_sql = """FROM venta_novedades WHERE idproducto NOT IN (
        SELECT idproducto FROM venta WHERE idproducto IS NOT NULL GROUP BY 1
        QUALIFY count(*) >= 0.02 * avg(count(*)) OVER ())"""
    failures = run.result.select("column_name", "screen", "n_failed").rows()
    assert ("idproducto", "value", len(database.sql(rare_products_sql))) in failures


def test_learn_screens_handles_high_cardinality_narrow_range_and_sparse_columns(spark):
    df = spark.range(13_000).selectExpr(
        "id % 800 AS product",
        "-34.69 + id % 15 / 100 AS latitude",
        "IF(id < 5, id, NULL) AS sparse",
    )
    results_df = run_screens(df, learn_screens(df, ["latitude"])).where(
        "screen != 'null'"
    )
    assert_rows(
        results_df["column_name", "rule", "n_failed"],
        [
            ("product", "one of 800 loaded values", 0),
            ("latitude", "-34.725 to -34.515", 0),
            ("sparse", "not learned: only 5 loaded values", 0),
        ],
    )


def test_learned_screens_pass_clean_data_and_detect_each_error_type(spark):
    def make_orders(start_id):
        return spark.range(start_id, start_id + 4000).selectExpr(
            "id",
            "id % 3 AS channel",
            "concat('AB-', id) AS code",
            "10 + id % 90 AS amount",
        )

    screens = learn_screens(make_orders(0), measures=["amount"])
    assert (
        collect_sorted_rows(
            run_screens(make_orders(4000), screens).where("n_failed > 0 OR alert")
        )
        == []
    )
    # Inject synthetic errors into 5% of the values in each column.
    corrupted_df = make_orders(4000).selectExpr(
        "IF(id % 20 = 0, NULL, id) AS id",
        "IF(id % 20 = 1, 7, channel) AS channel",
        "IF(id % 20 = 2, 'n/a', code) AS code",
        "IF(id % 20 = 3, -1, amount) AS amount",
    )
    alerts_df = run_screens(corrupted_df, screens).where("alert")
    assert_rows(
        alerts_df["column_name", "screen", "n_failed", "example"],
        [
            ("id", "null", 200, None),
            ("channel", "value", 200, "7"),
            ("code", "pattern", 200, "n/a"),
            ("amount", "range", 200, "-1"),
        ],
    )
