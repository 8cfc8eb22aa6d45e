"""Readers and writers: raw signal tables, CSV exports, snapshots, the signal store and the model store."""
