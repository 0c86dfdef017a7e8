"""Multi-step jobs: materialized inputs, loads, forecast publishing, alerting, dashboards."""
