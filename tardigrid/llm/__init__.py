"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Document operators read ``doc_id`` and ``text`` and follow the
conventions in :mod:`tardigrid.llm.corpus`. A ``NAME_job(spark, data_dir)`` function in the same
module applies the operator to the tables in a data directory.
"""
