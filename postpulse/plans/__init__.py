"""Batch jobs, one function per job, over DataFrames."""
