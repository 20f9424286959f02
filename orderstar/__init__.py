"""orderstar: a Spark-native warehouse for marketplace order exports.

Raw exports (customers, orders, order lines, payments, reviews, products, sellers and
category names) are cleaned, kept as type-2 history, modelled as a star schema with keyed
upserts, checked for quality and summarised into report measures.  Every step is a
DataFrame transformation, so Spark plans, partitions and shuffles the work.
"""

__all__ = ["entities"]
