"""Validation of downloads against the GTFS and GTFS-realtime specifications.

An `error` violates a requirement of a specification. A `warning` violates a recommendation or flags a very likely
mistake. Each download is parsed once, in `opened`. The `*_rules` modules validate the parsed data and produce
findings, which `report` aggregates per publisher.
"""
