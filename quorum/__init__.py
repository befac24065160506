"""quorum: question-and-answer forum analytics on Spark.

Users write questions, reply in threads, follow and like questions. Every
operator here takes whole tables as DataFrames and returns a lazy DataFrame,
so one call answers for all keys at once; the one-key case is a filter on
the input. Batch jobs that write (snapshots, refresh tables, reports) live in
``quorum.plans`` and streaming jobs in ``quorum.streaming``.
"""
