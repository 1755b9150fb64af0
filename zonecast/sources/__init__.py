"""Readers and writers for the inputs and the stage tables."""
