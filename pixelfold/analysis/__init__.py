"""Similarity search, clustering and classification on exported component scores."""
