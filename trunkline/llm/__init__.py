"""Operators that turn a raw corpus into training data for language models.

===================  ========================================================================
``html_extraction``  main-content extraction from web pages with a recurrent block labeller
``quality``          rule-based quality filtering with thresholds that limit false rejections
``licences``         licence family detection with a paragraph classifier and templates
``toxicity``         toxicity scoring with FTRL-proximal logistic regression
``exact_dedup``      exact deduplication with content-defined chunking
``simhash``          near-duplicate detection with SimHash fingerprints and BK-trees
``suffix_dedup``     deduplication of repeated byte strings with suffix arrays
``substring_dedup``  deduplication of passages against earlier documents with FM-indexes
``mixing``           source mixing to target weights with a hypergeometric splitting tree
``packing``          fixed-capacity token sequence packing with bulk-synchronous best fit
===================  ========================================================================

``queries`` applies each operator to a data directory. Nothing else in the library imports this package.
"""

from trunkline.session import register_pickle_by_value

register_pickle_by_value(__name__)
