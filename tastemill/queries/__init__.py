"""Built-in reports. Each takes a SparkSession and the location of the input tables.

Reports that can be expressed in SQL are followed by an equivalent DuckDB query named
``<REPORT_NAME>_SQL``. The tests validate each report against its reference query.
"""
