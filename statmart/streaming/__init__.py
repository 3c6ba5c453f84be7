"""Structured Streaming versions of the incremental jobs.

Each job reads its source as a file stream, keeps progress in a checkpoint
folder and merges every micro-batch into a stored table, in which a batch that
is replayed after a restart adds nothing.
"""
