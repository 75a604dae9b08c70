"""Operators for preparing training text: token counts, page text, URL rules,
near-duplicates, language and quality scores, benchmark leaks, packing, sharding and
vector search. Nothing outside this package imports it."""
