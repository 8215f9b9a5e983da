"""Readers and writers at the edges of the engine: tables, streams, the day store, JDBC."""
