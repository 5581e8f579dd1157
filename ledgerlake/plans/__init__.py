"""Logical plans of the build: staging, intermediates, marts, checks, reports."""
