"""feedpulse: product analytics on Spark for a social app's feed and messenger logs.

The library covers four jobs a data team runs every day:

* reporting: daily KPIs, active users, retention, period comparisons, text digests;
* anomaly alerts: metric series on a time grid, detectors, incidents, drill-down, rules;
* A/B tests: hash assignment, assignment audits, unit metrics and statistical tests;
* ETL: cleaning raw deliveries, repeatable day-partitioned loads, profile history.

Every operator is a plain function over DataFrames built from Spark's own
functions, so Catalyst and adaptive execution plan it for any cluster size.
"""

__version__ = "0.1.0"
