"""Batch jobs and the published queries over them."""
