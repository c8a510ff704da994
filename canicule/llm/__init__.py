"""Preparing text corpora for language-model training, at corpus scale on Spark.

Each module holds one operation on a table of documents, pages or conversations:

* ``quality``           – learned quality scores (random-indexing vectors, small network)
* ``line_dedup``        – passages repeated across documents, by content-defined line chunks
* ``near_duplicates``   – groups of near-copies (BagMinHash signatures, exact verification)
* ``decontamination``   – benchmark passages inside documents (FM-index per shard)
* ``mixing``            – a training mix with weighted sources, packed into blocks
* ``token_counts``      – token counts of whole texts for a given vocabulary file
* ``chat``              – training examples from conversations, one per assistant reply
* ``fingerprints``      – I-Match fingerprints over randomised lexicons
* ``html_text``         – the main text of web pages
* ``language_model``    – document log-probabilities over all subword segmentations
* ``merkle``            – a dataset manifest: one root, and a witness for each row
* ``token_files``       – token ids in compressed binary files, with checkpoints and checksums
* ``spelling``          – words one edit apart, grouped under their frequent spelling

``jobs`` applies them to the stored tables; ``text`` holds shared helpers.
"""

from canicule.functions.shipping import ship_by_value

# Executors get this package's code with each task, so only the driver needs it installed.
ship_by_value(__name__)
