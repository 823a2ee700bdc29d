"""Structured Streaming counterparts of the monthly batch jobs.

Each `start_` function returns a running query. By default it processes all available files and
then stops; restarting it with the same checkpoint location resumes where it left off.
Lending data can arrive months late, so no watermarks are set and late rows are never dropped.
"""
