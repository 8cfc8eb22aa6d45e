"""Incremental and streaming maintenance of the signal table and the hourly price table."""
