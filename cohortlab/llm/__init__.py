"""Preparing text corpora for language-model training: filtering, deduplication, mixing,
tokenization and materialisation, as Spark jobs over whole tables."""
