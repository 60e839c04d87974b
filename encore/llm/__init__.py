"""Operators for preparing language-model training data.

Web archives, nearest vectors, token files, language identification,
near-duplicates, benchmark overlap, licence notices, byte-level BPE, chat
formatting, repeated-line removal, token alignment, sequence packing and ranked search.  Each module holds one operator with a
DataFrame-to-DataFrame interface; ``jobs`` applies them to a folder of tables.
"""
