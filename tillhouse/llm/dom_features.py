"""Per-node features for the extraction model: node kind, attribute keywords and text statistics.

No feature depends on the words in the text, so the model is language-independent.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
from numpy.typing import ArrayLike

from tillhouse.llm.dom import TAGS_BY_KIND, Forest
from tillhouse.llm.tree_model import Evidence, Trees

_KIND_IDS = {
    kind: kind_id for kind_id, kind in enumerate(["page", "text", *TAGS_BY_KIND])
}

# Keywords commonly used in class, id and role attributes to identify a page section.
KEYWORDS_BY_ROLE = {
    "article": "article body content entry main post prose story text",
    "header": "head header masthead top",
    "furniture": """banner bottom breadcrumb breadcrumbs complementary contentinfo copyright foot
        footer legal menu nav navbar navigation pager pagination rail recommended related search
        share sharing side sidebar social tags toolbar topbar widget""",
    "intrusion": """ad ads advert advertisement advertising adverts alert consent cookie cookies
        gdpr login modal newsletter notice popup promo signup sponsor sponsored subscribe""",
    "comments": "comment commentlist comments discussion replies reply respond responses",
    "layout": "has layout no page with wrap wrapper",
}

_ROLE_KEYWORD_SETS = [set(keywords.split()) for keywords in KEYWORDS_BY_ROLE.values()]
_SEMANTIC_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_ENDS = tuple('.!?…。"”»')


def extract_features(forest: Forest) -> Evidence:
    trees = Trees(forest.parents, forest.depths)
    kind_ids = np.array([_KIND_IDS[kind] for kind in forest.kinds])
    is_kind = {kind: kind_ids == kind_id for kind, kind_id in _KIND_IDS.items()}
    is_container = ~(
        is_kind["text"] | is_kind["paragraph"] | is_kind["title"] | is_kind["heading"]
    )
    role_masks = np.array(
        [_compute_role_mask(attributes) for attributes in forest.attributes]
    )
    text_chars = np.array([len(text) for text in forest.texts])
    prose_chars = text_chars - forest.link_chars
    features = [
        *is_kind.values(),
        *(role_masks >> bit & 1 for bit in range(len(_ROLE_KEYWORD_SETS))),
        # Matches the article role and at least one other role.
        (role_masks & 1 == 1) & (role_masks > 1),
        *_compute_text_features(
            forest, trees, text_chars, prose_chars, is_container, is_kind["division"]
        ),
        *_compute_structural_features(trees, is_kind, prose_chars, is_container),
    ]
    has_text = trees.totals(text_chars) > 0
    return Evidence(trees, (np.array(features) * has_text).T, is_container, has_text)


def _compute_text_features(
    forest: Forest,
    trees: Trees,
    text_chars: np.ndarray,
    prose_chars: np.ndarray,
    is_container: np.ndarray,
    is_division: np.ndarray,
) -> list[np.ndarray]:
    """Compute text block statistics for each node's subtree. Prose is text outside links."""
    block_counts = np.maximum(trees.totals(text_chars > 0), 1)

    def average_per_block(values: ArrayLike) -> np.ndarray:
        return trees.totals(values) / block_counts

    link_density = 1 - trees.totals(prose_chars) / np.maximum(
        trees.totals(text_chars), 1
    )
    link_block_ratio = average_per_block(prose_chars * 8 < text_chars)
    return [
        link_block_ratio,
        is_container * (link_block_ratio > 0.25),
        is_container * link_density,
        is_container * (link_density > 0.6),
        average_per_block(["©" in text for text in forest.texts]),
        np.minimum(
            average_per_block(
                np.bincount(forest.with_control, minlength=len(block_counts))
            ),
            1,
        ),
        is_division * np.log1p(average_per_block(text_chars)) / 5,
        is_division
        * average_per_block([text.endswith(_SENTENCE_ENDS) for text in forest.texts]),
    ]


def _compute_structural_features(
    trees: Trees,
    is_kind: Mapping[str, np.ndarray],
    prose_chars: np.ndarray,
    is_container: np.ndarray,
) -> list[np.ndarray]:
    """Compute each node's position relative to its page's title, article and main body of prose."""
    roots = np.flatnonzero(is_kind["page"])
    page_idx = np.cumsum(is_kind["page"]) - 1
    root, parents = roots[page_idx], trees.parents
    subtree_prose = trees.totals(prose_chars)
    prose_before = np.cumsum(prose_chars) - prose_chars

    # Count the prose in a node's own paragraphs, excluding nested containers.
    containers = np.where(is_kind["paragraph"][parents], parents[parents], parents)
    direct_prose = np.bincount(
        containers[is_kind["text"]], prose_chars[is_kind["text"]], len(page_idx)
    )

    has_title = trees.totals(is_kind["title"]) > 0
    title_cumsum = np.cumsum(is_kind["title"])
    is_article = is_kind["article"] | is_kind["main"]
    has_article = trees.totals(is_article) > 0
    text_nodes = np.append(np.flatnonzero(is_kind["text"]), 0)
    next_text_parent = parents[text_nodes[np.cumsum(is_kind["text"])]]
    return [
        subtree_prose / np.maximum(subtree_prose[root], 1),
        direct_prose
        / np.maximum(np.maximum.reduceat(direct_prose, roots)[page_idx], 1),
        is_container
        * (prose_before - prose_before[root])
        / np.maximum(subtree_prose[root], 1),
        has_title,
        is_container & has_title[root] & ~has_title,
        has_title[root] & ~has_title & (title_cumsum == title_cumsum[root]),
        is_container & is_kind["title"][next_text_parent],
        is_container & is_kind["heading"][next_text_parent],
        has_article,
        has_article[parents] & ~has_article & ~is_kind["page"],
        is_article & has_title,
    ]


@lru_cache(maxsize=4096)
def _compute_role_mask(attributes: str) -> int:
    """Return a bitmask of the roles whose keywords appear in the element's semantic attributes."""
    tokens = {
        part.lower()
        for part in _NAME_PART.findall(
            " ".join(_SEMANTIC_ATTRIBUTE.findall(attributes))
        )
    }
    return sum(
        1 << bit for bit, keywords in enumerate(_ROLE_KEYWORD_SETS) if tokens & keywords
    )
