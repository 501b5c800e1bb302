"""Readers and writers for the shop's raw zone, exports and lake listing."""

from tillroll.sources.tables import (
    RAW_SCHEMAS,
    RAW_TABLES,
    TABLE_KEYS,
    load_shop_exports,
    load_tables,
    raw_zone_paths,
    read_csv_table,
    read_customer_exports,
    read_export,
    read_listing,
    read_parquet_table,
    shop_export_paths,
    with_arrival_order,
)

__all__ = [
    "RAW_SCHEMAS", "RAW_TABLES", "TABLE_KEYS", "load_shop_exports", "load_tables",
    "raw_zone_paths", "read_csv_table", "read_customer_exports", "read_export", "read_listing", "read_parquet_table",
    "shop_export_paths", "with_arrival_order",
]
