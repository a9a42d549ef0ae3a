"""Preparation of language-model training text: cleaning, mixing, encoding."""
