"""Job definitions, grouped by domain.

Every job is a function of ``(spark, data_dir, ...)`` that reads raw tables and returns a DataFrame. Jobs that write
output also take ``output_dir``. Each job's logic is defined alongside it as DataFrame transformations.
"""
