"""Readers for raw inputs: source tables, folders of files and feed descriptors."""
