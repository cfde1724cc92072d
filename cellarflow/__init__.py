"""cellarflow: a Spark-native batch and streaming engine for beverage sales exports.

Raw export lines are cleaned into bronze tables, modelled as a silver star schema with
hashed surrogate keys, and summarised into gold KPI tables. Every step is a DataFrame
transformation built from Spark's own expressions, so Catalyst plans and distributes it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
