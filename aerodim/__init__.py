"""aerodim: bronze-silver-gold loads of aviation reference feeds on Spark.

A dataset is described by a :class:`~aerodim.spec.DatasetSpec` (schema, header
flag, quality rules, derived columns and business key).  The engine validates
each delivered file, writes valid rows to a dated silver layer, sets invalid
rows aside with the rule they failed, and merges every file into a versioned
gold table that holds the latest row per key (a type 1 slowly changing
dimension).  Everything runs as DataFrame plans; nothing row-sized passes
through the Spark driver.
"""

from aerodim.spec import DatasetSpec, Transform

__all__ = ["DatasetSpec", "Transform"]
