"""Batch jobs that chain operators together and save their stages and reports."""
