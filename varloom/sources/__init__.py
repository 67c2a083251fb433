"""Readers and writers.

A text output is a directory of part files that form one valid file when concatenated in name order,
even if gzipped. Per-sample outputs have one such directory per sample. Writers fail if the output
path already exists.
"""
