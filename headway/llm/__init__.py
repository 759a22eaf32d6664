"""Text-corpus operators for preparing language-model training data.

Each module holds one operator with its own interface, followed by the thin job that
applies it to a data set's table. Python runs inside Spark tasks over Arrow batches;
Spark does all partitioning, grouping and joining.
"""
