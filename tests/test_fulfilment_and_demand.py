"""Handling times, revenue by residence and the demand forecast on hand-made rows."""

import datetime as dt

from tillroll.operators import demand, fulfilment, residence

ORDERS = "order_id long, customer_id long, order_date timestamp_ntz, total_amount double, status string, payment_method string, updated_at string"


def test_hours_in_each_status(spark):
    def version(order, status, at):
        return order, 1, None, 1.0, status, "card", f"2024-01-{at}"

    rows = [
        version(1, "pending", "01 00:00:00"), version(1, "pending", "01 05:00:00"), version(1, "shipped", "01 10:00:00"), version(1, "pending", "02 10:00:00"),
        version(2, "pending", "01 00:00:00"), version(2, "shipped", "01 01:30:00"), version(2, "shipped", "01 01:30:00"),
        version(3, "pending", "31 23:00:00"), (3, 1, None, 1.0, "shipped", "card", "2024-02-01 00:00:00"),
        version(4, "pending", "01 00:00:00"), version(None, "pending", "01 00:00:00"), version(None, "shipped", "02 00:00:00"),
        version(5, "shipped", "05 00:00:00"), version(5, "pending", "05 00:00:00"), version(5, "shipped", "05 02:00:00"),  # the same moment twice
    ]
    found = {tuple(r) for r in fulfilment.order_handling_times(spark.createDataFrame(rows[::-1], ORDERS)).collect()}
    assert found == {
        ("pending", "shipped", 2024, 1, 3, 2.0, 10.0), ("shipped", "pending", 2024, 1, 1, 24.0, 24.0), ("pending", "shipped", 2024, 2, 1, 1.0, 1.0),
    }
    assert fulfilment.order_handling_times(spark.createDataFrame([], ORDERS)).count() == 0


def test_revenue_goes_to_the_country_lived_in(spark):
    day = lambda month, d, hour=0: dt.datetime(2024, month, d, hour)
    history = spark.createDataFrame(
        [(1, "DE", day(2, 1, 12)), (1, None, day(4, 1)), (1, "FR", day(5, 1)), (2, "SE", day(1, 1))], "customer_id long, country_code string, valid_from timestamp_ntz"
    )
    placed = [
        (1, day(1, 1), 1.0, "shipped"), (1, day(2, 1, 12), 2.0, "shipped"), (1, day(3, 31), None, "shipped"),  # before, at and after the first version
        (1, day(4, 1), 4.0, None), (1, day(5, 1, 9), 5.0, "shipped"), (1, day(5, 2), 50.0, "returned"),
        (2, day(1, 1), 6.0, "shipped"), (3, day(1, 1), 7.0, "shipped"), (None, day(1, 1), 8.0, "shipped"), (2, None, 9.0, "shipped"),
    ]
    orders = spark.createDataFrame(placed, "customer_id long, order_date timestamp_ntz, total_amount double, status string")
    found = {tuple(r) for r in residence.revenue_by_residence(orders, history).collect()}
    assert found == {(2024, 1, "DE", 3, 3.0, 3), (2024, 2, None, 1, 4.0, 1), (2024, 2, "FR", 1, 5.0, 0), (2024, 1, "SE", 1, 6.0, 0), (2024, 1, None, 2, 15.0, 0)}


def test_later_orders_have_no_part_in_the_forecast(spark):
    cut_off = dt.datetime(2024, 12, 4)
    sold = [(7, -1, 2.0), (7, -100, 6.0), (7, -364, 4.0), (7, -400, 16.0), (7, 0, 3.0), (7, 28, 9.0), (8, -1, -5.0), (9, 1, 4.0), (None, -1, 4.0), (6, -900, 1.0), (5, -2, None)]
    lines = spark.createDataFrame([(i, p, q) for i, (p, _, q) in enumerate(sold)], "order_id long, product_id long, quantity double")
    orders = spark.createDataFrame([(i, cut_off + dt.timedelta(days=d)) for i, (_, d, _) in enumerate(sold)], "order_id long, order_date timestamp_ntz")
    found = {r.product_id: tuple(r)[1:] for r in demand.product_demand_forecast(lines, orders, cut_off).collect()}
    # A year ago these weeks sold 4 against the 16 of the year before them; product 7 sold 12 in the last year.
    assert found == {7: (3.0, 3.0, 2.0), 8: (0.0, 0.0, -5.0), 6: (0.0, 0.0, 0.0), 5: (0.0, 0.0, 0.0)}
    earlier = demand.product_demand_forecast(lines, orders.where(orders.order_date < cut_off), cut_off)
    assert {r.product_id: r.forecast_units for r in earlier.collect()} == {p: v[0] for p, v in found.items()}


def test_forecast_beats_the_weeks_before(spark, sf01):
    from tillroll import jobs

    error = lambda c: f"sum(abs({c} - actual_units))"
    forecast, previous, nothing = jobs.product_demand_forecast(spark, sf01).selectExpr(error("forecast_units"), error("previous_units"), error("0")).first()
    assert forecast < previous and forecast < nothing
