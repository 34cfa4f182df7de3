"""Intermediate harvest and model results, exposed as queries for tracing the lineage of reported metrics."""
