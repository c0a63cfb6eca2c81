"""The jobs, one module per subject area.

Each module has DataFrame-level functions (inputs in, report out) and runners that take a
session and a data folder of Parquet tables, the way a scheduler would call them.
"""
