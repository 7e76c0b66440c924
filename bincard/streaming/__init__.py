"""Structured Streaming jobs that keep tables up to date as new files arrive.

None uses a watermark, because a stock ledger must never drop late data: postings can be back-dated
by weeks. Results are independent of arrival order and batch boundaries, and each job resumes from
its checkpoint in the table store without losing or duplicating rows.
"""
