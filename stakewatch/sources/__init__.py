"""I/O for input files, stored tables, scratch space and relational databases."""
