"""Analytical queries on the election tables: results, seats, parties, alliances and careers.

Votes are always aggregated first, so window partitions and arrays only cover sets whose size is
independent of the electorate, such as the ballot numbers of one race, the parties, or the election
years. Unbounded groups are ranked with ``operators.ordering``.
"""
