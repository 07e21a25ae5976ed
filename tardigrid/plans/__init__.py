"""Batch analyses.

Every analysis is a function from DataFrames to a DataFrame. The ``*_job`` functions at the end of
each module bind them to the tables in a data directory.
"""
