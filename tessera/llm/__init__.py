"""Jobs that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames and, below it, the
query that applies the operator to a whole table.  Nothing else in the library imports this
package, so it can be left out.
"""
