"""Structured Streaming jobs that keep tables current as landed data arrives.

Each job reads a landed table as a file stream with a declared schema, keeps
its progress and state in a checkpoint folder (so a restart resumes where it
stopped), and writes every micro-batch into its own ``batch=<id>`` folder with
overwrite.  Spark re-runs a failed micro-batch with the same id and the same
input, so the rewrite replaces any partial output of the failed attempt and
every row lands exactly once.  The ``current_*`` readers give the table as a
reader should see it.
"""
