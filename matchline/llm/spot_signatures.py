"""Document fingerprints made of spot signatures: what follows the common words of a text.

A very common word such as "the" marks a spot.  The next content words after it, common
words left out, form a chain, and the chain with its marker is one signature.  Spots are
dense in running prose and rare in menus, tables and boilerplate, so two versions of an
article share most signatures whatever surrounds them.  The start of a text is a spot too,
which gives texts without any common word a signature of their own.

A fingerprint is the sorted set of its signatures' hashes, eight hex digits each, so equal
texts have equal fingerprints, and a fingerprint stands for itself: two of them are compared
without the texts.  It depends on nothing but the text and stays the same as a corpus grows.

Sets are compared by their Jaccard likeness, the shared part of their union.  It cannot
exceed the ratio of the set lengths.  With lengths divided into classes by powers of the
least likeness wanted, only sets of the same or neighbouring classes can reach it; all
others are settled without looking inside.

Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Articles, prepositions, pronouns, conjunctions and auxiliary verbs of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be but by for from had has have he her his if in is it its not of on or that the their they this to was were which will with you "
    "als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht sich sie sind über und von war wird zu zum "
    "au aux avec ce ces dans du elle en est et il ils je la le les leur mais ne nous ou par pas pour que qui sa se ses son sont sur un une vous "
    "al como con del el ella era esta este fue ha hay las lo los más muy no o para pero por se ser si sin su sus un una y ya"
).split()
CHAIN = 2
#: Stands for a common word in the row of words.
SPOT = "\x01"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def signatures(text: Column, common_words: list[str] = COMMON_WORDS, chain: int = CHAIN) -> Column:
    """The sorted distinct signature hashes of a text (``array<int>``).

    Of common words in a row the last one marks the spot.  A chain that meets the end of the text
    is shorter.  A text without content words has the one signature of its whole text; null and
    empty texts have none.
    """
    marked = F.transform(_words(text), lambda w: F.when(w.isin(*common_words), F.lit(SPOT)).otherwise(F.concat(w, F.lit(" "))))
    # The content words between two spots; a chain that needs more goes on behind the next spot.
    between = F.filter(F.split(F.array_join(marked, ""), SPOT), lambda words: words != "")

    alone = F.when(F.length(text) > 0, F.array(F.hash(text))).otherwise(F.array().cast("array<int>"))

    def hashes(parts: Column) -> Column:
        following = lambda at: F.array_join(F.slice(parts, at + 1, chain), "")
        chains = F.transform(parts, lambda _, at: F.hash(F.substring_index(following(at), " ", chain)))
        return F.when(F.size(parts) > 0, chains).otherwise(alone)

    # Inside an array, the parts are worked out once and not for every chain.
    return F.sort_array(F.array_distinct(F.flatten(F.transform(F.array(between), hashes))))


def fingerprint(found: Column) -> Column:
    """Signatures as one string of eight hex digits each."""
    return F.array_join(F.transform(found, lambda s: F.right(F.lpad(F.lower(F.hex(s.cast("long"))), 16, "0"), F.lit(8))), "")


def _length_class(size: Column, least: float) -> Column:
    return F.floor(F.log(size.cast("double")) / F.lit(-math.log(least)))


def likeness(one: Column, other: Column, least: float) -> Column:
    """Jaccard likeness of two sets of signatures, or 0 where it is below ``least``.

    Two empty sets are alike (1), an empty and a filled one are not (0).
    """
    sizes = F.size(one), F.size(other)
    near = F.abs(_length_class(sizes[0], least) - _length_class(sizes[1], least)) <= 1
    possible = near & (F.least(*sizes) >= F.greatest(*sizes) * F.lit(least))
    shared = F.size(F.array_intersect(one, other)).cast("double")
    exact = shared / (sizes[0] + sizes[1] - shared)
    return (
        F.when((sizes[0] == 0) & (sizes[1] == 0), 1.0).when((sizes[0] == 0) | (sizes[1] == 0), 0.0)
        .when(possible, F.when(exact >= least, exact).otherwise(0.0)).otherwise(0.0)
    )
