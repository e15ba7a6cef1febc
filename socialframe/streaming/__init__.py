"""Structured Streaming jobs over the access log as it arrives.

The log arrives as files in a landing folder, roughly in ``received_at``
order; ``access_stream`` reads it with the declared schema. Every job keeps
its progress and operator state in a checkpoint folder, so stopping it at any
point and starting it again with the same checkpoint continues where it left
off. Redelivered copies are identical in every column, including
``received_at``, so they are removed by a deduplication on
(access_id, received_at) whose state is bounded by an arrival-time watermark.
"""
