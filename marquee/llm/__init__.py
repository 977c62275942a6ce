"""Preparing text documents as training data for language models."""
