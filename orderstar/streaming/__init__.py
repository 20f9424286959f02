"""Structured Streaming jobs over arriving export rows.

Each job reads a folder of export files as a file stream, cleans rows with the same rules
as the batch layer and keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off without losing or repeating rows.  Results do not depend on how rows are
split into micro-batches.
"""
