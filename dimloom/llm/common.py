"""Word splitting and hash filters shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

# Size of a filter's bitmap; a fuller one lets more hashes through to the exact step behind it.
FILTER_BITS = 1 << 26

# Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space; bytes of
# non-ASCII characters stay, so a word is a run of letters, digits and non-ASCII characters.
_ALNUM = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower())
    if chr(c).isupper() else 0x20 for c in range(256))


def alnum_words(raw: bytes) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return raw.translate(_ALNUM).split()


class HashFilter:
    """A bitmap of hashes: tells for certain that a hash is not in it."""

    def __init__(self, bits: int = FILTER_BITS):
        self.bits = bits
        self.words = np.zeros(bits // 64, np.uint64)

    @staticmethod
    def of(hashes: DataFrame, bits: int = FILTER_BITS) -> HashFilter:
        """Read the filter of the only column, of type long: at most ``bits / 64`` numbers, whatever its rows."""
        slot = F.pmod(hashes.columns[0], F.lit(bits))
        rows = hashes.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))).alias("set")).toArrow()
        made = HashFilter(bits)
        made.words[rows["word"].to_numpy()] = rows["set"].to_numpy().view(np.uint64)
        return made

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes & np.uint64(self.bits - 1)
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
