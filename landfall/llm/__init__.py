"""Text corpus preparation for language model training.

==================  ==============================================================================
``language``        language identification by FTRL-trained logistic regression
``quality``         weakly supervised quality scoring from heuristic labelling functions
``toxicity``        severity grading by cumulative-link ordinal regression
``lm_scoring``      bits per byte under a context-mixing model, and a unigram baseline
``exact_dedup``     exact text deduplication in two passes with a Bloom filter
``jaccard``         exact detection of near-duplicate texts with signature trees
``embeddings``      near-duplicate vector detection with product quantisation
``mixing``          upsampling and downsampling sources to target weights by water-filling
``sharding``        placement through a weighted hash tree of regions, racks and shards
``tokenization``    byte-level BPE encoding and decoding as streaming transducers
``queries``         each of the above applied to the tables in a data directory
==================  ==============================================================================

The remaining modules are helpers for these. Nothing else in the library depends on this package.
"""
