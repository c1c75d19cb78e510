"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the source tables as
``{data_dir}/{table}.parquet``.  The functions read the tables with explicit
schemas and compose the operators; nothing is collected except bounded
results (top-k names, scalar ratios, small fitted statistics).
"""
