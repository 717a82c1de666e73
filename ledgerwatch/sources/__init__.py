"""Input tables, workbook ingestion, audit reports and output sinks."""
