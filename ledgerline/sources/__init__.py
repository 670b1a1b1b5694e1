"""Readers and writers: loaded tables, landing listings, workbooks and published outputs."""
