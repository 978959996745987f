"""Writers for tables, CSV files, reports and databases."""
