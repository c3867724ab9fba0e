"""DataFrame-to-DataFrame transformations.

The top-level modules are domain-agnostic and built for scale: ordered operations on very large groups, joins on
skewed keys, and ranking. The subpackages contain the business logic built on top of them.
"""
