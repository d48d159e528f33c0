"""Structured Streaming versions of the batch jobs.

Each stream reads new Parquet files under a declared schema and, per
micro-batch, writes mergeable partial results to
``<state>/<part>/batch=<n>/attempt=<t>``, never overwriting; a batch
replayed after a failure writes a later attempt and readers use only the
latest complete attempt of each batch, so it is never counted twice. The published
result aggregates all partials, which makes it independent of how input was
split into batches or in which order files arrived. Progress lives in the
query checkpoint, so a restart neither skips nor recounts a file.
"""
