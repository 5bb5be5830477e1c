"""Exploratory analysis of service features: distributions, nearest neighbours, embeddings, clusters and predictions."""
