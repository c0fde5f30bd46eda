"""Operators that clean, judge and encode text for language-model training data."""
