"""Structured Streaming jobs that keep results current as rows arrive.

Every job reads its table as a file stream with a declared schema and keeps
a checkpoint under the shared folder, so a stop and restart resumes where it
left off. Micro-batches land through ``foreachBatch`` as partial aggregates
written into a table partitioned by batch id with dynamic partition
overwrite: a batch replayed after a failure overwrites its own partition
instead of being counted twice. Results are aggregates over those partials.
"""
