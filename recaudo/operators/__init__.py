"""DataFrame-to-DataFrame building blocks.

``payments`` (approved totals per account and their join to obligations),
``phones`` (validation, slots, wide layout), ``portfolio`` (customer
figures), ``audit`` (quality checks and summaries), ``model`` and
``metrics`` (propensity model steps and hold-out metrics), ``ranking``
(running sums and ordinals that stay balanced under skew and repeats).
"""
