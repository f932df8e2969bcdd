"""I/O for input tables, spreadsheets, saved models, output tables and staging data."""
