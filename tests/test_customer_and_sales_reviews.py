"""Linked accounts, restated revenue, missing deliveries, complaint words and verified reviews on hand-made rows."""

import datetime as dt

from tillroll.operators import cleaning, customers, dedup, reviews, sales


def test_accounts_link_by_email_or_name_and_birth_date(spark):
    # Made-up people.
    rows = [
        (9, "Ann", "Lee", "a@x", "1990-01-01"), (4, "Ann", "Lee", "b@x", "1991-01-01"), (4, "B", "C", "A@X ", None),
        (7, " ann", "LEE ", None, "1991-01-01 00:00:00"), (1, "Ann", "Lee", "@x", None), (2, "Ann", "Lee", "@x", None),
        (3, " ", "Lee", "x@", "1991-01-01"), (5, "Änn", "Lee", "x@", "1991-01-01"), (9, "Ann", "Lee", "a@x", "1990-01-01"),
    ]
    table = spark.createDataFrame([(*r, "2020-01-01") for r in rows], "customer_id long, first_name string, last_name string, email string, date_of_birth string, registration_date string")
    found = {tuple(r) for r in customers.linked_customers(cleaning.clean_customers(table)).collect()}
    assert found == {(9, 4, 3), (4, 4, 3), (7, 4, 3), (1, 1, 1), (2, 2, 1), (3, 3, 1), (5, 5, 1)}


def test_revenue_as_known_at_month_end(spark):
    rows = [
        (1, "2024-01-05", "10.00", "shipped", "2024-01-05 10:00:00"), (1, "2024-01-05", "10.00", "returned", "2024-02-01 00:00:00"),
        (2, "2024-01-31", "5.50", "pending", "2024-02-03 00:00:00"),  # exported late
        (3, "2024-01-09", "1.00", "pending", "2024-01-10 00:00:00"), (3, "2024-02-09", "2.00", "pending", "2024-01-20 00:00:00"),  # moved to February
        (4, None, "9.00", "pending", "2024-01-10 00:00:00"), (None, "2024-01-01", "9.00", "pending", "2024-01-10 00:00:00"),
        (5, "2024-03-01", "7.00", "cancelled", "2024-03-01 09:00:00"),
    ]
    table = spark.createDataFrame([(r[0], 1, *r[1:], "card") for r in rows], "order_id long, customer_id long, order_date string, total_amount string, status string, updated_at string, payment_method string")
    found = sorted(tuple(r) for r in sales.revenue_restatement(cleaning.clean_orders(table)).collect())
    assert found == [(2024, 1, 10.0, 5.5, -4.5, 1, 1), (2024, 2, 2.0, 2.0, 0.0, 1, 1), (2024, 3, 0.0, 0.0, 0.0, 0, 0)]


def test_words_of_complaints(spark):
    # Made-up reviews.
    texts = [(1, 1, "1", "Broke!", "It BROKE, é2 broke"), (2, 1, "2", None, "fine"), (3, 1, "5", "fine", "fine"), (4, 1, "5", None, None),
             (5, 2, "1", None, None), (6, 3, "1", "broke", None), (7, 1, "great", "broke", None), (1, 1, "1", "Broke!", "It BROKE, é2 broke")]
    table = spark.createDataFrame([(*r, "2024-01-01") for r in texts], "review_id long, product_id long, rating string, title string, review_text string, review_date string")
    products = spark.createDataFrame([(1, "p", "Toys", "1"), (1, "p", "Art", "1"), (2, "p", "Art", "1"), (3, "p", None, "1")], "product_id long, product_name string, category string, price string")
    found = {tuple(r) for r in reviews.complaint_words(cleaning.clean_reviews(table), cleaning.clean_products(products)).collect()}
    assert found == {("Art", w, 1, 1 / 3, 0.0) for w in ("broke", "it", "é2")}


def test_reviews_of_real_buyers(spark):
    orders = [(1, 1, "2024-05-02 23:00:00", "returned"), (2, 1, "2024-05-01 08:00:00", "cancelled"), (3, 2, None, "shipped"), (4, None, "2024-01-01", "shipped")]
    orders = spark.createDataFrame([(*r, "1", "card", "2024-06-01 00:00:00") for r in orders], "order_id long, customer_id long, order_date string, status string, total_amount string, payment_method string, updated_at string")
    lines = spark.createDataFrame([(k, k, 7, 1, "1", "1") for k in (1, 2, 3, 4)], "order_item_id long, order_id long, product_id long, line_number int, quantity string, unit_price string")
    asked = [(1, 7, 1, "2024-05-02"), (2, 7, 1, "2024-05-01"), (3, 7, 2, "2024-06-01"), (4, 7, None, "2024-06-01"), (5, 7, 1, None), (6, 8, 1, "2024-06-01")]
    asked = spark.createDataFrame([(*r, "5") for r in asked], "review_id long, product_id long, customer_id long, review_date string, rating string")
    found = reviews.verified_reviews(cleaning.clean_reviews(asked), dedup.orders_latest(cleaning.clean_orders(orders)), dedup.order_items_dedup(cleaning.clean_order_items(lines)))
    assert {r.review_id: r.bought_at for r in found.collect() if r.verified} == {1: dt.datetime(2024, 5, 2, 23)}
    assert found.count() == 6 and found.where("NOT verified AND bought_at IS NOT NULL").count() == 0
