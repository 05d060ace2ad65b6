"""ledgerwatch: batch analytics for card transactions on Apache Spark.

Cleans raw daily exports, models them as a star schema, loads the star into a
versioned warehouse behind data-quality checks, scores every transaction on six
behavioural risk signals and reports what each score threshold catches and
misses against confirmed fraud labels. Every step is a DataFrame operator, so
Catalyst plans the whole job and executors do all row-level work.
"""

__version__ = "0.1.0"
