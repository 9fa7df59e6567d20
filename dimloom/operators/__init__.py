"""Reusable dimensional-modelling operators on DataFrames."""
