"""Preparation of web-scale text for language-model training, as Spark jobs."""
