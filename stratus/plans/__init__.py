"""Jobs: read the tables, compose operators, write and return results."""
