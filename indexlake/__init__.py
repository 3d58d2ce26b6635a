"""indexlake: a Spark-native warehouse for monthly price-index panels.

Readings of an index (one value per area, month and spending division) are
scanned from Parquet, staged with their category names, and refined into
marts: month-over-month and year-over-year change per area and per division,
and a latest-month league of areas. Reports, data-quality audits, load
auditing, dated snapshots, incremental release merges and a streaming mart
sit on the same DataFrame operators.
"""

__version__ = "0.1.0"
