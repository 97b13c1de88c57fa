"""Structured Streaming jobs that update lake tables as files arrive.

Sales can arrive weeks late and must not be dropped, so no job sets a watermark. Running totals
per key are kept in Spark's RocksDB state store. Jobs that need every previous row keep that state
in a lake table instead. All jobs produce the same tables regardless of batch order, batch size
or the number of restarts.
"""
