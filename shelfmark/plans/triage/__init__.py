"""Ticket triage: extract plain text and column requests, and find the source file most likely to need the fix."""
