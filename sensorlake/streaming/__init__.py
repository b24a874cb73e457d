"""Structured Streaming forms of the jobs.

Every stream reads files as they land (a file source), keeps its progress in
a checkpoint folder and writes through an exactly-once sink (a file sink, or
``foreachBatch`` whose writes are keyed by batch id so a replayed batch
overwrites its own output).  Event-time operators use a watermark; those
that Spark has no streaming form for run the batch operators in steps
(``steps``).
"""
