"""Jobs over the landed tables, one function per result table."""
