"""countvault: a Spark engine that turns landed RNA-seq count matrices into a verified warehouse.

Submissions (a gene x library count matrix and its sample sheet, landed as text
lines) are fingerprinted and verified, validated rule by rule, reshaped into
typed curated tables, loaded as runs into a star schema with key and not-null
checks, published atomically, judged by data-quality gates and reported.
"""
