"""Preparation of text corpora for training language models.

Near-duplicate removal, repeated-passage removal, web archives, quality
rules, sharding, chat and tool-call formatting, benchmark decontamination,
source mixing and token files.  Every operator takes and returns DataFrames;
``queries`` applies each of them to a folder of tables.
"""
