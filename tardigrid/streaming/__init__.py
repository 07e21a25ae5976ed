"""Structured Streaming jobs over the live feed.

Every job is a :class:`~tardigrid.streaming.job.StreamJob`. The ``*_job`` functions at the end of
each module run a job on the recorded feed in a data folder and return its final result.
"""
