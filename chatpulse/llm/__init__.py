"""Operators that prepare text collections for training language models.

Each module holds one operator on DataFrames and, at its end, the query that
applies it to a stored table:

* ``quality``      weakly supervised quality rules
* ``ngram_join``   exact Jaccard join over word shingles
* ``repeats``      removal of byte strings that occur more than once
* ``mixing``       sampling sources to target weights
* ``packing``      packing token sequences into fixed-length rows
* ``licenses``     licence notices in texts
* ``digests``      similarity digests
* ``tree_model``   byte-level language model
* ``chat_format``  chat rendering that reads back exactly
* ``warc``         seekable archives of web pages
* ``sentence_pieces``  token ids from a SentencePiece model, and texts from ids
* ``fill_middle``  fill-in-the-middle texts that can be put back
* ``importance``   drawing the documents most like a set of target texts

``text`` and ``exchange`` hold what several of them share.
"""
