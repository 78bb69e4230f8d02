"""Preparation of language-model training text: filters, deduplication, mixing, archives.

Every operator takes and returns DataFrames.  Operators that need to look at the
bytes of long texts do so in Arrow batches inside tasks (see ``text_arrays``);
everything that crosses documents is a Spark join, grouping or sort.
"""
