"""DataFrame-in, DataFrame-out operators for cleaning, the star schema, KPIs,
forecasting, alerting and data quality."""
