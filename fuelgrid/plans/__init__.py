"""Table-level queries and end-to-end jobs."""
