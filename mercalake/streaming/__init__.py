"""Structured Streaming versions of the incremental jobs.

Every stream uses ``foreachBatch`` and writes each attempt at a micro-batch to a new
folder named by its batch id; readers keep the latest committed attempt of each batch.
Spark's checkpoint records which batches are done, so a restart resumes after the last
committed batch, and a replayed batch adds an attempt with the same content instead of
applying twice. Nothing is deleted. No watermark is used: late rows are always merged,
never dropped.
"""
