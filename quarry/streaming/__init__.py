"""Structured Streaming versions of the jobs that run continuously as files arrive.

Every job reads a folder (or file) of arriving files with a declared schema, keeps its state
in a checkpoint folder, and writes to a sink that survives restarts without loss or double
counting: Spark's file sink (committed through its metadata log) for appended rows, or a
change log of updated aggregate rows written idempotently per micro-batch.
"""
