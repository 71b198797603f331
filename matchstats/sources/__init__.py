"""Reading, ingesting, validating, curating and exporting match result tables."""
