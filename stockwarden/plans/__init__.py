"""Entry points: the reports and jobs that wire stored tables to the operators.

Each takes a SparkSession and a warehouse `source` directory, and returns a DataFrame. Reports are
read-only. Jobs also commit their writes to `output` as one idempotent run, so they can be safely
restarted, and return a result read back from `output`.
"""
