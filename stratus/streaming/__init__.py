"""Structured Streaming variants of the incremental loads.

Both streams read new files with a fixed schema, keep their progress in a
checkpoint, and merge each micro-batch into the warehouse with the same
idempotent first-wins rules as the batch loads; a replayed micro-batch adds
nothing, so a restart neither skips nor repeats data.
"""
