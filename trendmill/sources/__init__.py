"""Readers and writers: input tables, the price store, text files and JDBC."""
