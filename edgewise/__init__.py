"""edgewise: graph ranking and rating factorization on Spark DataFrames.

The library reads follow graphs and rating tables (as parquet tables or as raw
edge-list / tab-separated text), derives vertex sets, degrees and edge weights,
offers a small message-passing API (send along edges, aggregate per vertex,
join back, Pregel-style supersteps) built from joins and grouped aggregations,
and runs PageRank variants, TrustRank, ALS, full-batch gradient factorization
and SVD++ on top of it. Every job returns its result as a DataFrame.

Layout:
  sources    readers for parquet tables and edge / rating text, result sink
  functions  column builders: vectors, deterministic start states, text rules
  operators  graph, messages, iteration with lineage cuts, Pregel, batched solve
  plans      the algorithms and whole jobs, one function per published table
"""
