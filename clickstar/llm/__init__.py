"""Operators that prepare text corpora: deduplication, language and licence labels, mixing, packing, archives."""
