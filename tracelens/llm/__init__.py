"""Operators that turn raw text corpora into training data for language models."""
