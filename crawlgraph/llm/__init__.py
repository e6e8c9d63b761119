"""Operators that prepare crawled text for language-model training.

Main-text extraction, tokenizing, token files, decontamination, quality
filtering, language-model scores, duplicate removal and vector search. Each
module holds one operator with a general interface, and one query that applies
it to a whole table.
"""
