"""Structured Streaming jobs over the point feed and the odds log.

Sources are folders of Parquet files read with a declared schema and a
bounded number of files per micro-batch.  Sinks are checkpointed, so a
stopped job resumes where it left off without losing or repeating output.
"""
