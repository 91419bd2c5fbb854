"""Readers and writers: landed line tables, stored tables, CSV drops, staging, JDBC."""
