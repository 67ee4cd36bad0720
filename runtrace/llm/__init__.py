"""Preparing text collections for language-model training: cleaning, deduplicating,
mixing, sharding, tokenising and searching, each as Spark jobs over whole tables."""
