"""starspark: dimensional data warehousing on Spark.

Load raw sources into typed tables, build star schemas with gap-free surrogate keys, answer cube questions
(roll-ups, top members, scoped measures, what-if scenarios), publish reporting views that shred XML columns, check
data quality and mine association rules, all as DataFrame-in, DataFrame-out functions that Spark plans and runs.
"""

__version__ = "0.1.0"
