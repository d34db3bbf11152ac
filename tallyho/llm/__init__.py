"""Jobs that prepare text for training language models.

* ``language``      – language identification (naive Bayes over character n-grams)
* ``simhash``       – near-duplicate documents by SimHash fingerprints
* ``decontaminate`` – benchmark passages inside documents (positional index)
* ``secret_scan``   – credentials, scanned once per distinct text (ledger)
* ``personal_data`` – e-mail addresses, phone, card and network numbers
* ``packing``       – best-fit packing of token pieces into sequences
* ``url_filter``    – allow / block verdicts for URLs by path templates
* ``topk``          – exact highest inner products (MaxScore)
* ``scoring``       – language-model scores (byte contexts, word frequencies)
* ``centroids``     – clusters of vectors (k-means with an incremental distance matrix)
* ``spelling``      – words that differ by one letter, and their usual forms
* ``toxicity``      – toxic texts, by compression with two dictionaries
* ``warc``          – web archives: deterministic sharded writing, reading back

``jobs`` applies each of them to the standard tables. Functions that run in
Python workers are sent by value, so executors need not have this package.
"""

import sys

from tallyho.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
