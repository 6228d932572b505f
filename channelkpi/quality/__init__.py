"""Data quality checks on the input feeds that help explain unexpected KPI results."""
