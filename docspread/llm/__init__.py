"""Operators that prepare text corpora for language models.

Per-document operators are Arrow functions from a text column to a result
column, so every other column of the table passes by untouched, whatever its
name. Operators that compare documents shuffle fingerprints, postings or
digests, never whole groups of documents into one task.
"""
