"""Structured Streaming versions of the batch jobs.

Each ``start_*`` function returns a running query. By default it processes the available data and
stops; given a ``trigger_interval``, such as "1 minute", it keeps running. A query restarted with
the same checkpoint directory resumes where it stopped. No stream uses a watermark, because late
data is always accepted.
"""
