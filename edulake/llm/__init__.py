"""Preparing text corpora for language-model training.

Each module holds one operation as plain functions on DataFrames, and a job
`(spark, data_dir)` that applies it to the corpus tables of a folder:

- `quality`: weakly supervised document quality
- `toxicity`: toxic text, learned from confirmed examples and unlabelled text
- `rules`: a ledger of quality rules with versioned policies
- `site_lines`: boilerplate lines of a site
- `near_duplicates`: classes of near-duplicate documents
- `contamination`: benchmark passages in documents
- `pieces`: piece encoding and decoding with a SentencePiece BPE model
- `token_files`: document lengths of flat token files
- `main_text`: the main text of web pages
- `archives`: legacy web archives to WARC
- `collocations`: phrases whose words occur together more often than by chance
- `simhash`: groups of documents with nearly equal SimHash fingerprints
- `periodic_runs`: stretches that repeat themselves, and texts without the repeats

No other package of the library imports this one.
"""
