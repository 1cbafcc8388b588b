"""Preparing text corpora for training language models: deduplication, filtering,
masking, tokenising and packing, each as a ``DataFrame -> DataFrame`` operator."""
