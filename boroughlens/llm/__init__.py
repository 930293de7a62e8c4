"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame:

* ``bpe``             - byte-pair encoding and decoding
* ``url_rules``       - allow and block rules over hosts and paths
* ``line_dedup``      - removal of repeated multi-line chunks
* ``simhash``         - near-duplicate documents by fingerprint distance
* ``exact_dedup``     - identical documents
* ``quality``         - base text statistics and compression limits
* ``packing``         - documents into fixed-length training sequences
* ``licences``        - licence notices and their inheritance by folder
* ``language``        - language identification
* ``substring_dedup`` - removal of long word spans that repeat anywhere
* ``periodic_runs``   - passages that repeat with a period, cut to one period
* ``toxicity``        - toxic texts and their offending sentences
* ``divergence``      - how the sources of a language differ in their words

``batches`` and ``storage`` hold what they share; ``queries`` applies each
operator to a folder of tables.
"""
