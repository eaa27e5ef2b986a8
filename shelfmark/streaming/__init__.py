"""Structured Streaming jobs.

Each function starts a query that resumes from its checkpoint folder and applies every micro-batch to its table exactly
once. By default it processes the available data and stops; with a trigger interval in `every`, it keeps running. No
job uses a watermark, because lines can be resent weeks late and must not be dropped.
"""
