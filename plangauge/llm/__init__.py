"""Prepare text corpora for language model training. See the README in this directory."""
