"""Readers for the input tables, the zipped CSV timetables and the Protocol Buffers feeds."""
