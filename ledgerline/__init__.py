"""ledgerline: a Spark-native retail order warehouse and analytics library.

Order lines arrive as typed monthly deliveries, raw CSV extracts and
spreadsheet workbooks. ledgerline validates them, loads them insert-only into
a star schema with stable surrogate keys, and answers profitability,
customer and trend questions over the warehouse. A second track prepares the
lines for exploration (missing values, IQR capping, features) and computes
the summary tables behind the usual exploratory charts.

Everything runs as Spark DataFrame plans: Catalyst prunes and pushes down,
aggregations combine map-side, and Python runs on executors only where a
file format needs decoding (workbooks).

Subpackages:

- ``functions``: column-expression helpers (schema, exact rounding, dates,
  distributed quantiles).
- ``sources``: readers for the order-line tables, CSV extracts and workbooks.
- ``operators``: DataFrame-to-DataFrame operators (quality checks,
  warehouse build and load, reports, preparation, exploration, audits).
- ``plans``: runnable jobs that take a session and a source folder.
- ``streaming``: Structured Streaming versions of the dedup, the warehouse
  load and the running aggregates.
"""

__version__ = "0.1.0"
