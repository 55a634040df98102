"""tandem: co-occurrence mining and near-duplicate text search on Spark.

Two families of DataFrame-in, DataFrame-out operators:

* frequent itemsets and association rules over basket tables
  (``tandem.operators.itemsets``, ``tandem.operators.rules``);
* MinHash / LSH near-duplicate search over text
  (``tandem.operators.similarity``, ``tandem.operators.exact``,
  ``tandem.operators.quality``, ``tandem.operators.graph``).

Readers and writers live in ``tandem.sources``; whole jobs that bind the
operators to stored tables live in ``tandem.plans``; incremental and
streaming jobs live in ``tandem.streaming``.
"""

__version__ = "0.1.0"
