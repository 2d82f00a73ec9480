"""Operators: DataFrame-to-DataFrame functions planned by Catalyst."""
