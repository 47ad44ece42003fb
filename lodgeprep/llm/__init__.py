"""Preparation of web text for language-model training: filtering, scoring, joining, encoding."""
