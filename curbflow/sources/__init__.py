"""Readers and writers for declared tables, CSV, files with schema drift, topics and workspaces."""
