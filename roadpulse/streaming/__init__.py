"""Structured Streaming jobs.

Each ``start_*`` function builds the job's plan from the shared operators,
starts it on the given source and sink with its own checkpoint folder and
returns the running ``StreamingQuery`` to the caller.  Sources and sinks are
objects from :mod:`roadpulse.sources.topics` and :mod:`roadpulse.sinks`.
"""
