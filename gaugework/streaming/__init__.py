"""Structured Streaming jobs that keep readings, quality counts and latest values current.

Each job reads a stored table as a file stream, keeps running state in its
checkpoint (no watermark, so late rows are never dropped) and writes every
micro-batch's output into a folder named by the batch id.  A replayed batch
overwrites its own folder, so restarts neither lose nor repeat rows.
"""
