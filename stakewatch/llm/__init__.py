"""Operators that prepare text for training language models.

Each operator takes DataFrames and reads only the columns listed in its docstring. Reports return
their own schema and filters preserve the input schema, so other columns may have any name.
"""
