"""Base datasets for the indicators: work plans, deliveries, hours and evaluations.

Each scoping rule (period, soft deletion, unit attribution) is defined once in this package.
All functions are lazy; Spark prunes any columns that a caller does not use.
"""
