"""Readers and writers: line tables, raw text files, typed tables and the model store."""
