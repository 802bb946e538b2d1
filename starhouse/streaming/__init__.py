"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes a stream and a dedicated ``TableStore``, which holds both its tables and its checkpoint,
and returns the started query. No job uses a watermark, because orders can arrive months late and
must still be included.
"""
