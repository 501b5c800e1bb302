"""tillroll: a Spark-native refresh and analytics library for an online shop's data lake.

Raw customer, product, order, order-line and review exports are cleaned,
enriched and turned into customer, product and monthly sales metrics, plus
quality reports, deduplicated views, basket analytics, streaming upkeep and
learned models, all as DataFrame plans that Spark optimises and distributes.
"""

__version__ = "0.1.0"
