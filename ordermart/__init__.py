"""ordermart: a Spark-native order warehouse.

Dirty order batches are staged as text, validated, typed and deduplicated into a clean
table, described by dictionaries with stable surrogate keys, loaded into a star-shaped
mart and checked by a suite of data-quality rules whose results are logged.  Every step
is a DataFrame transformation; writing is separate and goes through `sources.tables`.
"""

__all__ = ["schemas"]
