"""Readers and writers: tables, raw text, the record store, watchlists, JDBC."""
