"""Fuzzy matching of modifier names to menu item names within a catalog.

Scores follow the token-sort ratio ``100 × (1 − edits / (len a + len b))``
on normalised, word-sorted keys.  Comparing every modifier with every item
of a catalog grows with the product of their counts, so candidates come
from equi-joins on rare tokens instead:

* ``best_name_match`` needs every pair scoring at least 70.  Such a pair
  has at most ``0.3 × (len a + len b)`` edits, so the two keys share at
  least 40% of the longer key's characters (as multisets).  Prefix
  filtering then guarantees they share one of the rarest characters of
  each key's prefix, so joining on prefix tokens loses no such pair.
* ``match_modifiers_to_items`` ranks items by trigram similarity and keeps
  the nearest ``k`` per modifier (the ranking is the feature).  Pairs below
  ``min_trigram`` cannot rank, and prefix filtering on trigrams again finds
  every pair at or above it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiosklake.functions.text import normalize_name, token_sort, token_sort_ratio, trigram_similarity, word_trigrams
from kiosklake.sources.tables import Tables


def name_keys(names: DataFrame, name_col: str) -> DataFrame:
    """Add ``norm`` and the word-sorted ``key`` of a name column."""
    return names.withColumn("norm", normalize_name(F.col(name_col))).withColumn("key", token_sort(F.col("norm")))


def char_tokens(df: DataFrame, id_cols: list[str], key: str = "key") -> DataFrame:
    """One row per character of ``key``, numbered per character so the multiset is a set."""
    chars = df.select(*id_cols, F.posexplode(F.split(F.col(key), "")).alias("_pos", "_ch")).filter(F.col("_ch") != "")
    occ = Window.partitionBy(*id_cols, "_ch").orderBy("_pos")
    return chars.select(*id_cols, F.concat(F.col("_ch"), F.lit("#"), F.row_number().over(occ).cast("string")).alias("token"))


def prefix_tokens(tokens: DataFrame, id_cols: list[str], freq: DataFrame, size: Column) -> DataFrame:
    """The ``size`` rarest tokens of each record (global order: frequency, token)."""
    ranked = tokens.join(freq, "token")
    w = Window.partitionBy(*id_cols).orderBy(F.col("freq").asc(), F.col("token").asc())
    return ranked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= size).drop("_r", "freq")


# A score of at least 70 (after rounding to 2 places) allows at most this
# share of edits, and forces this minimum share of common characters.
_MAX_EDIT_SHARE = 0.30005
_MIN_COMMON_SHARE = 1 - 2 * _MAX_EDIT_SHARE


def score_candidates(mods: DataFrame, items: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Every (catalog, modifier key, item key) pair that can score ``threshold``.

    Candidate pairs share a prefix character token; the count filter makes
    this exact for the 70-point threshold of the token-sort ratio.
    """
    assert threshold >= 70.0, "prefix sizes below are derived for scores of at least 70"
    m_ids, i_ids = ["catalogid", "mkey"], ["catalogid", "ikey"]
    m_tok = char_tokens(mods.select("catalogid", F.col("key").alias("mkey")).distinct(), m_ids, "mkey")
    i_tok = char_tokens(items.select("catalogid", F.col("key").alias("ikey")).distinct(), i_ids, "ikey")
    freq = m_tok.select("token").unionAll(i_tok.select("token")).groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    # Minimum common characters t = ceil(share × length); prefix = length − t + 1.
    share = math.floor(_MIN_COMMON_SHARE * 10000) / 10000

    def prefix_size(key: str) -> Column:
        n = F.length(key)
        t = F.greatest(F.lit(1), F.ceil(n * F.lit(share)))
        return n - t + 1

    m_pre = prefix_tokens(m_tok.join(mods.select("catalogid", F.col("key").alias("mkey")).distinct(), m_ids), m_ids, freq, prefix_size("mkey"))
    i_pre = prefix_tokens(i_tok.join(items.select("catalogid", F.col("key").alias("ikey")).distinct(), i_ids), i_ids, freq, prefix_size("ikey"))
    pairs = m_pre.join(i_pre, ["catalogid", "token"]).select("catalogid", "mkey", "ikey").distinct()
    # Length filter: edits are at least the length difference.
    la, lb = F.length("mkey"), F.length("ikey")
    pairs = pairs.filter(F.abs(la - lb) <= F.lit(_MAX_EDIT_SHARE) * (la + lb))
    return pairs.withColumn("score", token_sort_ratio("mkey", "ikey")).filter(F.col("score") >= threshold)


def best_name_match_from(modifiers: DataFrame, menu: DataFrame, threshold: float = 70.0) -> DataFrame:
    mods = name_keys(modifiers.select("catalogid", "modifiername").distinct(), "modifiername")
    mods = mods.filter(F.col("norm").isNotNull() & (F.col("norm") != "") & ~F.col("norm").startswith("no "))
    items = name_keys(menu.select("catalogid", F.col("menuitemname").alias("itemname")).distinct(), "itemname").filter(F.col("key").isNotNull())
    scored = score_candidates(mods, items, threshold)
    named = scored.join(mods.select("catalogid", "modifiername", F.col("key").alias("mkey")), ["catalogid", "mkey"]).join(
        items.select("catalogid", "itemname", F.col("key").alias("ikey")), ["catalogid", "ikey"]
    )
    w = Window.partitionBy("catalogid", "modifiername").orderBy(F.col("score").desc(), F.col("itemname").asc())
    best = named.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return best.select("catalogid", "modifiername", "itemname", "score")


def best_name_match(spark: SparkSession, root: str) -> DataFrame:
    """For each modifier name in a catalog, the best menu item name scoring 70 or more."""
    t = Tables(spark, root)
    return best_name_match_from(t.modifier_entries(), t.menu_entries())


# Modifier groups whose choices are levels, changes or sauce choices are not items.
EXCLUDED_GROUP_PATTERN = r"(?i)(level|change|sauce choice)"
# Words that mark a size variant.
SIZE_WORDS = r"(?i)\b(small|medium|large|regular|kids?|family|[0-9]+ ?(oz|ounce|pc|piece))\b"


def trigram_candidates(mods: DataFrame, items: DataFrame, min_sim: float) -> DataFrame:
    """Pairs of (modifier, item) in a catalog with trigram similarity ≥ ``min_sim``.

    Exact by prefix filtering: records sharing a fraction ``min_sim`` of their
    trigram union share a token among each record's
    ``|x| − ceil(min_sim × |x|) + 1`` rarest trigrams.
    """
    m = mods.select("catalogid", "mid", F.explode("grams").alias("token"))
    i = items.select("catalogid", "iid", F.explode("grams").alias("token"))
    freq = m.select("token").unionAll(i.select("token")).groupBy("token").agg(F.count(F.lit(1)).alias("freq"))

    def size(n: Column) -> Column:
        return n - F.ceil(n * F.lit(min_sim)) + 1

    m_pre = prefix_tokens(m.join(mods.select("catalogid", "mid", F.size("grams").alias("_n")), ["catalogid", "mid"]), ["catalogid", "mid"], freq, size(F.col("_n"))).drop("_n")
    i_pre = prefix_tokens(i.join(items.select("catalogid", "iid", F.size("grams").alias("_n")), ["catalogid", "iid"]), ["catalogid", "iid"], freq, size(F.col("_n"))).drop("_n")
    return m_pre.join(i_pre, ["catalogid", "token"]).select("catalogid", "mid", "iid").distinct()


def match_modifiers_to_items_from(
    modifiers: DataFrame, menu: DataFrame, min_score: float = 70.0, min_trigram: float = 0.4, k: int = 10
) -> DataFrame:
    """Nearest menu items of each eligible modifier, scored and tiered.

    Eligible modifiers are active, not named ``no …`` and not in level,
    change or sauce-choice groups.  Per modifier the ``k`` items with the
    highest trigram similarity (at least ``min_trigram``) are scored; the
    result holds the best match, all matches at or above ``min_score``, the
    tier (≥ 90 high, ≥ 75 medium, else review), the direction (which name
    contains the other), a size flag and the price difference.
    """
    # The newest row decides whether a modifier is active; name and price come from that same row.
    newest = F.struct("mapping_modified_on", "isactive", "modifiername", "price")
    mods = modifiers.filter(~F.coalesce(F.col("modifiergroupname").rlike(EXCLUDED_GROUP_PATTERN), F.lit(False)))
    mods = mods.groupBy("catalogid", "modifierid").agg(F.max(newest).alias("n")).filter("n.isactive")
    mods = mods.select("catalogid", "modifierid", "n.modifiername", F.col("n.price").alias("modifierprice"))
    mods = name_keys(mods, "modifiername").filter(F.col("norm").isNotNull() & (F.col("norm") != "") & ~F.col("norm").startswith("no "))
    mods = mods.withColumn("grams", word_trigrams("norm")).withColumnRenamed("modifierid", "mid").filter(F.size("grams") > 0)
    items = menu.groupBy("catalogid", "menuitemid").agg(
        F.max_by("menuitemname", "mapping_modified_on").alias("itemname"), F.max_by("pricecents", "mapping_modified_on").alias("pricecents")
    )
    items = name_keys(items, "itemname").withColumn("grams", word_trigrams("norm")).withColumnRenamed("menuitemid", "iid").filter(F.size("grams") > 0)
    pairs = trigram_candidates(mods, items, min_trigram)
    m = mods.select("catalogid", "mid", "modifiername", "modifierprice", F.col("key").alias("mkey"), F.col("norm").alias("mnorm"), F.col("grams").alias("mg"))
    i = items.select("catalogid", "iid", "itemname", "pricecents", F.col("key").alias("ikey"), F.col("norm").alias("inorm"), F.col("grams").alias("ig"))
    scored = pairs.join(m, ["catalogid", "mid"]).join(i, ["catalogid", "iid"]).withColumn("similarity", trigram_similarity("mg", "ig"))
    scored = scored.filter(F.col("similarity") >= min_trigram)
    near = Window.partitionBy("catalogid", "mid").orderBy(F.col("similarity").desc(), F.col("iid").asc())
    top = scored.withColumn("_r", F.row_number().over(near)).filter(F.col("_r") <= k).withColumn("score", token_sort_ratio("mkey", "ikey"))
    top = top.withColumn(
        "direction",
        F.when(F.col("mnorm") == F.col("inorm"), "same")
        .when(F.col("inorm").contains(F.col("mnorm")), "modifier_in_item")
        .when(F.col("mnorm").contains(F.col("inorm")), "item_in_modifier")
        .otherwise("overlap"),
    )
    match = F.struct(
        F.col("score").alias("score"),
        F.col("iid").alias("menuitemid"),
        F.col("itemname").alias("itemname"),
        F.col("similarity").alias("similarity"),
        F.col("direction").alias("direction"),
        (F.col("modifierprice") - F.col("pricecents").cast("decimal(20,0)") / 100).cast("decimal(14,3)").alias("pricedifference"),
    )
    agg = top.groupBy("catalogid", F.col("mid").alias("modifierid"), "modifiername").agg(
        F.max_by(match, F.struct(F.col("score"), F.col("similarity"), (-F.col("_r")).alias("_near"))).alias("best"),
        F.sort_array(F.collect_list(F.when(F.col("score") >= min_score, match)), asc=False).alias("matches"),
    )
    tier = F.when(F.col("best.score") >= 90, "high").when(F.col("best.score") >= 75, "medium").otherwise("review")
    return agg.select(
        "catalogid",
        "modifierid",
        "modifiername",
        F.col("best.menuitemid").alias("menuitemid"),
        F.col("best.itemname").alias("itemname"),
        F.col("best.score").alias("score"),
        tier.alias("tier"),
        F.col("best.direction").alias("direction"),
        (F.col("modifiername").rlike(SIZE_WORDS) | F.col("best.itemname").rlike(SIZE_WORDS)).alias("sizeflag"),
        F.col("best.pricedifference").alias("pricedifference"),
        "matches",
    )


def match_modifiers_to_items(spark: SparkSession, root: str) -> DataFrame:
    """Nearest menu items per eligible modifier with tiers, direction and price difference."""
    t = Tables(spark, root)
    return match_modifiers_to_items_from(t.modifier_entries(), t.menu_entries())
