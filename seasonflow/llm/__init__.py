"""Operations that prepare text, vectors and chats as language-model training data.

Each module holds one operation with a general interface (DataFrames in, DataFrames
out) and one job function of ``(spark, data_dir)`` that runs it over a whole table:

  quality.py        n-gram language model that separates fluent text from junk
  simhash.py        near-copies of documents by SimHash fingerprints and BK-trees
  personal_data.py  e-mail addresses, phone, card and IP numbers, by voting labelers
  mixing.py         how often to use each document so that sources meet their shares
  bpe.py            byte-level BPE encoding and decoding
  url_rules.py      allow and block rules over URLs
  language_model.py hierarchical Pitman-Yor word model and document scores
  vector_groups.py  near-copies among embeddings by shared nearest pivots
  neighbours.py     nearest neighbours along shifted space-filling curves
  chat.py           conversations rebuilt from event logs and rendered for training
  token_counts.py   token counts of texts without building the tokens
  runs.py           passages that repeat back to back within a text
  repair.py         chats brought back into alternating turns with the fewest edits

Python code that runs in Spark tasks travels by value, so workers need numpy and
pyarrow but not this package on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
