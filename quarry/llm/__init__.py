"""Operators that turn a crawled corpus into training data.

Each module holds one operator as a function from DataFrame to DataFrame; ``queries`` applies
them to whole tables. Heavy per-text work runs on Arrow batches inside Spark tasks, everything
that crosses documents is a Spark shuffle.
"""
