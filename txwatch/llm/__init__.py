"""Preparing text and embedding tables as training data: tokens, duplicates, secrets, toxicity, mixing, search.

``txwatch.llm.jobs`` lists every job as a function of a folder of Parquet
tables; each module holds one operation on DataFrames.
"""
