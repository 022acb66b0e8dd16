"""Surrogate join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digests do not compress, so keep them short. At this length, a trillion keys collide with probability about 1e-15.
_DIGEST_BYTES = 16


def digest(*columns: Column | str) -> Column:
    """Hash the columns into a compact, collision-resistant surrogate key (truncated SHA-256)."""
    hashed = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
    # The hash is never null. Marking it non-nullable stops the optimizer from recomputing it in pre-join null checks.
    return F.coalesce(F.substring(hashed, 1, _DIGEST_BYTES), F.lit(b""))
