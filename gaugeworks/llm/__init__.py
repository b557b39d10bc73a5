"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with an integer `doc_id` column and a `text` column, and follow these conventions:

- Extra columns are ignored, or passed through by operators that filter or rewrite documents. Their
  names never collide with an operator's internal columns.
- Null text is treated as empty, texts are processed in full, and empty input produces empty output.
- Row-wise operators return a result for every row, regardless of its id. Operators that use the id
  as a key first apply `relations.deduplicate_by_id`.
- Intermediate results are materialized under `spark.checkpoint.dir`, so losing an executor only reruns its tasks.
"""
