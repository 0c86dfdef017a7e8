"""shoplens: retail sales analytics on Apache Spark.

Raw invoice lines from daily CSV exports and spreadsheet workbooks are cleaned,
keyed and costed, loaded incrementally into a star schema, summarised into
dashboard KPIs, turned into a weekly per-product demand forecast with a
backtest and uncertainty ranges, and screened for margin and demand alerts.
Every step is a DataFrame transformation, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
