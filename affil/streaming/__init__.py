"""Structured Streaming versions of the extract stage.

Work lines arrive continuously as files; these queries process them
incrementally with checkpointed progress, so a stopped query restarts from
its last committed micro-batch and no line is appended twice.
"""
