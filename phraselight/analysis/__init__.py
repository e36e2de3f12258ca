"""Reporting and text mining built on phrase counts and scores."""
