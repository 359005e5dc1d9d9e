"""Typed readers for the job inputs: received lines, the topic and landed snapshots."""
