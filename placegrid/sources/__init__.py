"""Readers and writers for the input tables, the border files and the stores."""
