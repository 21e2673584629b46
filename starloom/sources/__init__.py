"""Readers and writers: feeds, corpus lines, input tables and exports."""
