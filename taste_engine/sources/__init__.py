"""Schemas, readers and writers for the catalogue, ratings, links and tags tables."""
