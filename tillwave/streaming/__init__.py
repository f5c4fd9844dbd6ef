"""Continuous forms of the stateful jobs, on Structured Streaming.

Every query here runs from a checkpoint folder, so a stopped job resumes
where it left off, and writes to a sink that is idempotent per micro-batch
(the file sink's own commit log, or ``foreachBatch`` overwriting the batch's
folder), so a replayed batch replaces rather than adds.
"""
