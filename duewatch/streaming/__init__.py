"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Feed files can arrive weeks late and an old message can still change a result, so no job uses a
watermark or drops late data. A job's output never depends on how its input was split into
micro-batches.
"""
