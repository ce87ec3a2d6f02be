"""Term weighting and keyword search on Spark.

Turns a corpus (a directory of text files, or any table with an id and a text
column) into per-document term counts, sublinear term frequencies, document
frequencies and a TF-IDF index, and scores documents against keyword queries.
Every operator is a DataFrame transformation.
"""

__version__ = "0.1.0"
