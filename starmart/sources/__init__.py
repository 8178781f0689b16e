"""Readers for the operational tables, and writers for the tables that the jobs maintain."""
