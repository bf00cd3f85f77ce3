"""Structured Streaming versions of the dedup, the warehouse load and the running aggregates.

Order lines arrive as a stream in ``received_at`` order. Every job here
writes through ``foreachBatch`` into tables partitioned by micro-batch
epoch, and each epoch's work is a pure function of the epoch's rows and the
epochs before it. A replayed epoch after a crash therefore overwrites its
own partition with the same rows. The row ids seen so far are in Spark's state
store; with the checkpoint's progress log this gives exactly-once results.
"""
