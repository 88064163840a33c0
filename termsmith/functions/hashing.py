"""Stable shard buckets computed on the JVM.

The bucket of a mapping is the first eight bytes of SHA-1 over the UTF-8
bytes of ``label + TAB + object_id``, read as an unsigned little-endian
64-bit integer, modulo the shard count.  The digest is reordered as hex pairs
and converted through base 16 to a DECIMAL(20,0), which holds every unsigned
64-bit value exactly, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha1_bucket(label: Column, object_id: Column, n: int | Column) -> Column:
    return text_bucket(F.concat_ws("\t", label, object_id), n)


def text_bucket(text: Column, n: int | Column) -> Column:
    """The first 8 bytes of the text's SHA-1, read as a little-endian number, modulo ``n``."""
    digest = F.sha1(F.encode(text, "UTF-8"))
    little_endian = F.concat(*[F.substring(digest, 1 + 2 * i, 2) for i in reversed(range(8))])
    unsigned = F.conv(little_endian, 16, 10).cast("decimal(20,0)")
    modulus = F.lit(n) if isinstance(n, int) else n
    return F.pmod(unsigned, modulus.cast("decimal(20,0)")).cast("int")
