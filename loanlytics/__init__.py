"""Loan-approval data lifecycle on Spark.

Cleans application history into a feature table, keeps latest-value and point-in-time feature
views, makes reproducible splits and samples, trains and registers tree ensembles, scores request
tables and streams, audits and mitigates group bias, and measures data drift. Every operator is a
function from DataFrames to DataFrames or Columns; jobs in ``loanlytics.plans`` compose them over a
folder of Parquet tables.
"""

__all__ = ["schema"]
