"""Preparation of text corpora for language-model training: duplicate removal,
filtering, formatting, tokenising and packing, each as a Spark job."""
