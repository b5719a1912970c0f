"""Analyses that combine indicators, track them over time or traverse the unit hierarchy."""
