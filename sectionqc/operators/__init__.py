"""DataFrame-to-DataFrame transformations.

Operators do not read sources or write outputs. Most are lazy; those that iterate, check a size or
reuse an expensive intermediate result trigger Spark jobs when called.
"""
