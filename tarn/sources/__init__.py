"""Readers and writers: lake tables, spreadsheet pulls, files, topics, change logs, JDBC."""
