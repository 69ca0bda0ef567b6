"""Operators that turn raw web text into training data for language models."""
