"""The hotel catalogue: coordinates, data quality checks, duplicate detection and change history."""
