"""Writers for stored tables, CSV files and workbooks."""
