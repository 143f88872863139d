"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

An arbitrarily late row can invalidate a file, supersede a result or change a past season. No
watermark can safely expire state, so state is persisted in tables rather than on executors.
Each micro-batch recomputes and upserts the affected keys. This makes batch replays idempotent
and the output independent of arrival order and batch boundaries.

Every job returns a ``DataStreamWriter``: start it with any trigger, or pass it to ``run_available_now``.
"""
