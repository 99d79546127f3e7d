"""Data quality audits of the export, and of the impact of report filters and keys."""
