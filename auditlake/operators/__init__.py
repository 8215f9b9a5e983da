"""DataFrame -> DataFrame operators: parsing, reports, analytics."""
