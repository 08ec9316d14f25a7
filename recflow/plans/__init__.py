"""Batch jobs.  Each job takes a session, the folder of stored tables and its parameters."""
