"""Schemas, readers for the two event logs, and writers for the tables the jobs maintain."""
