"""Incremental jobs on Structured Streaming.

Each ``run_*`` function processes the files that have arrived since its last run and then stops,
so a scheduler can call it daily or every few minutes. Checkpoints and state are stored under the
output directory. Writes are idempotent, so a micro-batch can be replayed safely after a failure.

``max_files`` limits the number of files per micro-batch; each run still processes all available files.
"""
