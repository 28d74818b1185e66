"""Text corpus and embedding preprocessing for language model training.

The rest of the library does not import this package. Its transformations take and return
DataFrames; ``jobs`` applies them to the tables in an input directory.
"""
