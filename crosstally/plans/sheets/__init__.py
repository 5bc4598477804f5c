"""Cell-level views of the sheets and data quality checks."""
