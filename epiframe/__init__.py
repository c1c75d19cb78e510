"""epiframe: cohort analytics and binary risk modelling on case records, built on Spark.

The package turns a table of tested-person case records (published as daily
extracts with several versions per case) into

* a clean modelling cohort (latest version per case, positive results, complete rows),
* profiles of that cohort (class balance, age distributions, cross tables, outcome rates),
* time series per state of residence (daily, cumulative and weekly counts),
* encoded feature tables, chi-square slot tests and class-weighted logistic risk models,
* evaluation figures (ROC and PR curves, AUROC, confusion matrices, per-label metrics),
* loaders for landed extracts and feed pages into partitioned history tables, batch and streaming.

Every operator takes and returns Spark DataFrames; nothing is collected row by row.
"""

__version__ = "0.1.0"
