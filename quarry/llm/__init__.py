"""Operators for preparing text corpora: filtering, cleaning, deduplication,
sharding, tokenizing and packing of documents.

Each module holds one operator with its general interface and a job that applies
it to the tables of a data folder. Nothing else in the library imports this
package.
"""
