"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

The operators take a DataFrame with a `text` column and, where documents are compared with each
other, an integer `doc_id`. They follow these conventions:

* Text is never truncated, regardless of length. Null text is treated as empty.
* Empty input produces an empty result with the usual schema.
* Extra input columns never cause conflicts. Columns added by an operator overwrite input columns
  of the same name.
* Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss.
* Operators that run Python cap the session's Arrow batches at 4 MB, unless a limit is already set.

Nothing else in the library depends on this package.
"""
