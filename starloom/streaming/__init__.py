"""Structured Streaming versions of the loads: each micro-batch is an idempotent warehouse write.

Every job reads a source folder as a file stream, keeps its progress in a
checkpoint under the cluster's checkpoint root, and writes each micro-batch
either through an exactly-once file sink or into a folder named by the batch
id (overwritten if the batch is replayed after a restart), so replaying a
batch changes nothing.
"""
