"""edrates: population-rate analytics for emergency-care count extracts on Spark.

The package cleans aggregated attendance extracts, builds population
denominators and area-deprivation indicators, answers descriptive queries,
checks data quality and fits binomial, quasibinomial and penalised additive
models whose sufficient statistics are reduced on the executors.

Subpackages
-----------
sources     declared-schema readers for the extracts, CSV and workbook loaders, sinks
functions   column-level helpers (missing text, bands, periods, weighted means)
operators   reusable DataFrame operators (reshape, guarded joins, statistics, loess, ids)
plans       table-building jobs, descriptive queries, quality checks and reports
models      distributed model fitting and scoring
streaming   incremental, restartable loading of arriving extract files
"""

__version__ = "0.1.0"
