"""Structured Streaming jobs that incrementally update persistent tables.

Each job processes the available data and stops, or keeps running if ``every`` sets a trigger interval. Restarting with
the same ``output_dir`` resumes from the checkpoint. Rows may be late, duplicated or out of order: no watermark drops
them, and the result matches that of the batch job over all data received so far.
"""
