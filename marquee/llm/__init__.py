"""Text operators that prepare a training corpus: scoring, filtering, deduplication, mixing, encoding.

Each operator takes a DataFrame with an id and a text column and returns a new
DataFrame; other columns of the input are never read, so their names are free.
``queries`` applies every operator to the tables of one folder. Nothing else in
the package imports this subpackage.
"""
