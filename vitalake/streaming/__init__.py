"""Structured Streaming jobs that keep stored tables in step with arriving records.

Every job reads new files of a landing folder, processes each micro-batch in
``foreachBatch`` with the batch operators of this package, and writes
append-only, batch-tagged outputs. A replayed batch either overwrites its own
output partition or finds its keys already stored, so restarts from the
checkpoint never duplicate rows. No watermark is set on clinical time: a record
arriving 400 days late is still processed, and deduplication is against the
stored target, which never forgets a key.
"""
