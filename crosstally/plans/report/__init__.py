"""The reconciliation report: daily hours, detail, summary, charts and exports."""
