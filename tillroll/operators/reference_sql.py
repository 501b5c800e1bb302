"""Named SQL views shared by the reference statements of the jobs.

Each job that can be stated in plain SQL keeps a DuckDB statement beside its
code. Those statements build on the cleaned, deduplicated and metric tables,
whose SQL bodies live beside their own code; this module assembles the
WITH-clauses a statement needs, in dependency order.
"""

from __future__ import annotations

from tillroll.operators import cleaning, dedup, metrics

FIRST_CATALOGUE_ROW_SQL_BODY = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sku NULLS FIRST,
         product_name NULLS FIRST, category NULLS FIRST, brand NULLS FIRST, price NULLS FIRST,
         weight_kg NULLS FIRST, price_category NULLS FIRST) AS rn
  FROM products_clean WHERE product_id IS NOT NULL)
WHERE rn = 1
"""

REVIEWS_ONCE_SQL_BODY = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY product_id NULLS FIRST,
         customer_id NULLS FIRST, rating NULLS FIRST, review_date NULLS FIRST) AS rn
  FROM reviews_clean)
WHERE rn = 1
"""

# name -> (body, names it reads)
VIEWS: dict[str, tuple[str, tuple[str, ...]]] = {
    **{name: (body, ()) for name, body in cleaning.CLEAN_SQL.items()},
    "orders_latest": (dedup.ORDERS_LATEST_SQL_BODY, ("orders_clean",)),
    "customers_dedup": (dedup.CUSTOMERS_DEDUP_SQL_BODY, ("customers_clean",)),
    "order_items_dedup": (dedup.ORDER_ITEMS_DEDUP_SQL_BODY, ("order_items_clean",)),
    "products_dedup": ("SELECT DISTINCT * FROM products_clean", ("products_clean",)),
    "first_catalogue_row": (FIRST_CATALOGUE_ROW_SQL_BODY, ("products_clean",)),
    "reviews_once": (REVIEWS_ONCE_SQL_BODY, ("reviews_clean",)),
    "customer_metrics": (metrics.CUSTOMER_METRICS_SQL_BODY, ("orders_clean", "customers_clean")),
    "product_metrics": (metrics.PRODUCT_METRICS_SQL_BODY, ("order_items_clean", "products_clean")),
    "monthly_sales": (metrics.MONTHLY_SALES_SQL_BODY, ("orders_clean",)),
}


def with_views(select_sql: str, *names: str) -> str:
    """Prefix ``select_sql`` with the WITH-clauses of ``names`` and their inputs."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for dep in VIEWS[n][1]:
            visit(dep)
        order.append(n)

    for n in names:
        visit(n)
    ctes = ",\n".join(f"{n} AS ({VIEWS[n][0]})" for n in order)
    return f"WITH {ctes}\n{select_sql}"
