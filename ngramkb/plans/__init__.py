"""Whole pipelines: the one-plan knowledge base and the staged, resumable flow."""
