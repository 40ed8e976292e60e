"""Fuzzy match keys for names and contact details, used to avoid pairwise comparisons."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.contacts import email_key
from tillhouse.operators.dimensions import UNKNOWN
from tillhouse.toolkit.components import connected_components, link_by_shared_keys
from tillhouse.toolkit.scratch import materialize

# Below this length, a single-character edit usually produces a different name.
_MIN_FUZZY_NAME_LENGTH = 8

_STREET_ABBREVIATIONS = {
    "street": "st",
    "road": "rd",
    "lane": "ln",
    "avenue": "ave",
    "apartment": "apt",
}

# Translation table from accented Latin letters to their base letters.
_ACCENTED = "".join(
    c for c in map(chr, range(0xE0, 0x250)) if unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def cluster_fuzzy_matches(match_keys_df: DataFrame) -> DataFrame:
    """Cluster nodes with the same ``evidence`` type and ``detail`` value and similar ``names``.

    Returns each matched ``node`` with its ``component``, the component ``size``, and the evidence
    types that linked it in ``matched_on``.
    """
    # Most match keys belong to a single node, so only generate name variants for shared keys.
    candidates_df = link_by_shared_keys(
        materialize(match_keys_df, "details"), "node", ["evidence", "detail"]
    )
    variant = F.explode(_deletion_variants(F.col("names"))).alias("spelling")
    signatures_df = materialize(
        candidates_df.select("node", "evidence", "detail", variant), "signatures"
    )
    edges_df = link_by_shared_keys(
        signatures_df, "node", ["evidence", "detail", "spelling"]
    )
    matched_on = F.sort_array(F.collect_set("evidence")).alias("matched_on")
    components_df = connected_components(edges_df.select("node", "anchor").distinct())
    return components_df.join(edges_df.groupBy("node").agg(matched_on), "node")


def name_variants(name: Column) -> Column:
    """Return the name's tokens concatenated in sorted and original order; empty if missing."""
    words = normalize_words(name)
    sorted_name = F.array_join(F.sort_array(F.split(words, " ")), "")
    return F.array_compact(F.array(sorted_name, F.replace(words, F.lit(" "))))


def normalize_email(email: Column) -> Column:
    """Strip separators and +tags from the local part, as they rarely distinguish people."""
    return F.regexp_replace(email_key(email), r"\+[^@]*|[._-](?=.*@)", "")


def normalize_street(address: Column) -> Column:
    street = normalize_words(address)
    for word, abbreviation in _STREET_ABBREVIATIONS.items():
        street = F.regexp_replace(street, rf"\b{word}\b", abbreviation)
    return street


def normalize_words(text: Column) -> Column:
    """Lowercase and strip accents and punctuation; null for blank text or ``UNKNOWN``."""
    unaccented = F.translate(F.lower(text), _ACCENTED + "'’", _UNACCENTED)
    words = F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
    return F.regexp_substr(words, F.lit(rf"\A(?!{UNKNOWN}\z).+"))


def _deletion_variants(names: Column) -> Column:
    """Return each name and, if it is long enough, all of its single-character deletions.

    Names share a variant if they differ by one insertion, deletion, substitution or adjacent swap.
    """

    def generate_variants(name: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(name) + 1)
        deletions = F.transform(
            positions, lambda pos: F.overlay(name, F.lit(""), pos, 1)
        )
        meets_min_length = F.length(name) >= _MIN_FUZZY_NAME_LENGTH
        return F.when(meets_min_length, deletions).otherwise(F.array(name))

    return F.array_distinct(F.flatten(F.transform(names, generate_variants)))
