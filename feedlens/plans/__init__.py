"""Scheduled jobs: each chains operators, writes its outputs and returns its main result."""
