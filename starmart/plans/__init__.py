"""Load pipelines for the staging, dimension, fact and dashboard tables."""
