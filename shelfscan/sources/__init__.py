"""Readers and writers for the input tables, the CSV stages, the stored catalogue and scratch tables."""
