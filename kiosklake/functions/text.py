"""Text expressions: name-based UUIDs, name normalisation and similarity.

All are native Column expressions (no Python UDF), so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiosklake.functions.columns import col_of

# RFC 4122 namespace for fully qualified domain names.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def uuid5(name) -> Column:
    """Version 5 (SHA-1, DNS namespace) UUID of a text, lower-case with hyphens.

    Equal to Python's ``uuid.uuid5(uuid.NAMESPACE_DNS, name)``.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(col_of(name), "UTF-8")))
    variant_nibble = F.lower(F.hex(F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-5"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant_nibble,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def normalize_name(c) -> Column:
    """Lower-case, punctuation to spaces, ``6pc`` to ``6 piece``, ``oz`` to ``ounce``,
    ``slaw`` to ``coleslaw``, white space collapsed and trimmed."""
    s = F.lower(F.trim(col_of(c)))
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_\s]", " ")
    s = F.regexp_replace(s, r"(?<![\p{L}\p{N}_])([0-9]+)pc(?![\p{L}\p{N}_])", "$1 piece")
    s = F.regexp_replace(s, r"(?<![\p{L}\p{N}_])oz(?![\p{L}\p{N}_])", "ounce")
    s = F.regexp_replace(s, r"(?<![\p{L}\p{N}_])slaw(?![\p{L}\p{N}_])", "coleslaw")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def token_sort(normalized) -> Column:
    """Words of a normalised name sorted and joined by one space."""
    n = col_of(normalized)
    return F.when(n == "", F.lit("")).otherwise(F.array_join(F.array_sort(F.split(n, " ")), " "))


def token_sort_ratio(a, b) -> Column:
    """``100 × (1 − edits / (len a + len b))`` on sorted-word keys, 2 places.

    Equal keys score 100.  Uses the uncapped Levenshtein distance.
    """
    a, b = col_of(a), col_of(b)
    total = F.length(a) + F.length(b)
    score = F.round((F.lit(1) - F.levenshtein(a, b).cast("decimal(20,0)") / total) * 100, 2)
    return F.when(a == b, F.lit(100)).otherwise(score).cast("decimal(5,2)")


def word_trigrams(normalized) -> Column:
    """Distinct trigrams of each word, padded with two leading and one trailing space."""
    words = F.filter(F.split(col_of(normalized), " "), lambda w: w != "")
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


def trigram_similarity(ta, tb) -> Column:
    """Shared over total distinct trigrams of two trigram sets."""
    ta, tb = col_of(ta), col_of(tb)
    inter = F.size(F.array_intersect(ta, tb))
    union = F.size(F.array_union(ta, tb))
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def array_to_text(c) -> Column:
    """A JSON array of strings as comma-separated title-cased text (NULL on bad JSON).

    Words are split on anything that is not a letter or digit, so
    ``"gluten-free"`` becomes ``"Gluten-Free"``.
    """
    items = F.from_json(col_of(c), "array<string>")

    def title(s):
        return F.regexp_replace(F.lower(s), r"(^|[^\p{L}\p{N}])(\p{L})", "$1\u0000$2")

    cased = F.transform(items, lambda s: _upper_marked(title(s)))
    return F.array_join(cased, ", ")


def _upper_marked(s) -> Column:
    # Upper-case every letter that follows the marker, then drop the markers.
    parts = F.split(s, "\u0000")
    head = F.element_at(parts, 1)
    rest = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    fixed = F.transform(rest, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.concat(head, F.array_join(fixed, ""))


def upsell_level(c) -> Column:
    """Upsell level spellings folded to item, order, aiitem or aiorder (else NULL)."""
    folded = F.regexp_replace(F.lower(col_of(c)), r"[-_ ]", "")
    return F.when(folded.isin("item", "order", "aiitem", "aiorder"), folded)


def upsell_type(c) -> Column:
    """Display label of an upsell level: Item, Order, AI-Item or AI-Order (also for a plain ``ai``)."""
    lvl = F.when(F.lower(F.trim(col_of(c))) == "ai", "aiorder").otherwise(upsell_level(c))
    return F.when(lvl == "item", "Item").when(lvl == "order", "Order").when(lvl == "aiitem", "AI-Item").when(lvl == "aiorder", "AI-Order")
