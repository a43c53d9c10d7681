"""Relational operators over cleaned logs: DataFrame in, DataFrame out."""
