"""Journey planning with transfers, for a table of origin, destination and departure time queries.

`search` answers any number of queries in one batch. `demands` builds them from cancelled trains and from routes.
"""
