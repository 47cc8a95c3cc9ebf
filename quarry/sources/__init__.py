"""Inputs (tables, text, topics, images) and sinks (text, delimited, topics)."""
