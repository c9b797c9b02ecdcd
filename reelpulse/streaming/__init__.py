"""Structured Streaming jobs that read from file sources.

Each job takes source and output folders and returns the running query. The checkpoint is stored in the output folder,
so restarting with the same folders resumes the job. Late data is never dropped, so unbounded state is kept in tables,
and each micro-batch merges its partial result into them. Spark's state store is used only when the state is small.
"""
