"""Structured Streaming jobs over report rows and report files.

Reports can arrive months late and late data must not be dropped, so no job uses a watermark.
Ordering comes from columns in the data, and job state is persisted in tables on shared storage.
Results are independent of micro-batch boundaries, batch order and restarts.
"""
