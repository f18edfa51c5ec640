"""Readers and writers for message logs, stored tables and the three archive formats."""
