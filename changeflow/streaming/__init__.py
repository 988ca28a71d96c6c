"""Structured Streaming: sinks, the bounded runner, stateful operators and feed jobs."""
