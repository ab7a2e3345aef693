"""Streaming pipelines that incrementally update warehouse tables as files arrive.

None uses a watermark: rows can arrive weeks late or have placeholder dates, and must never be
dropped. Results are therefore independent of batch boundaries, batch order and restarts.
"""
