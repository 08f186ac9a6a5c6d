"""Operators that prepare text, URLs and vectors for training language models."""
