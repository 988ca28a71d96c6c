"""changeflow: Spark jobs over a feed of wiki change events.

The package decodes change events from a Kafka topic (or a replay of one kept
as files), and computes activity analyses over them with the same DataFrame
code for batch tables and Structured Streaming.

Layout:

* ``schema``      fixed schemas of the feed record, the envelope and the event
* ``session``     session helpers and the shared work folder for checkpoints
* ``functions``   column expressions (time, JSON checks, text predicates, SSE)
* ``sources``     table, file-stream, Kafka and JSON-lines sources
* ``operators``   reusable DataFrame operators (decode, windows, top-k, ...)
* ``plans``       the analyses themselves, one function per result
* ``streaming``   sinks, stateful operators and the stream runner
"""

__all__ = ["schema", "session"]
