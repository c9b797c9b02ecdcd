"""DOM trees of many pages stored as flat arrays, so operations are vectorised across pages one level at a time."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np

from reelpulse.llm.batches import sizes_to_offsets
from reelpulse.llm.dom import CUES, HEADING_TAGS, Node
from reelpulse.llm.words import splitmix64

FEATURE_SLOTS = 1 << 15
# Paragraph and list elements, as opposed to page regions.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption li ol p pre ul".split()
)
# A node is a region, a paragraph or a text block.
NUM_NODE_KINDS = 3

# The lowest cue bit. All higher bits indicate some kind of boilerplate.
_ARTICLE_CUE = 1
_HEADER_CUE = 1 << list(CUES).index("header")


class Forest:
    """Trees sharing one node index space. ``parents`` holds each node's parent index; a root is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, sizes_to_offsets(np.bincount(depths))[1:-1]
        )

    def gathered(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        values = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(values, self.parents[level], values[level])
        return values

    def inherited(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Accumulate ``values`` with ``combine`` along the path from the root to each node."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[self.parents[level]], values[level])
        return values

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to its root."""
        node_ids = np.arange(len(mask))
        return self.inherited(
            np.where(mask | (self.parents == node_ids), node_ids, 0), np.maximum
        )


class ParsedPages(Forest):
    """A batch of parsed pages with per-node feature extraction."""

    def __init__(self, trees: Sequence[list[Node]]) -> None:
        self.sizes = np.array([len(tree) for tree in trees])
        self.page = np.repeat(np.arange(len(trees)), self.sizes)
        parents, depths, tags, classes, cues, self.texts, link_chars = zip(
            *[node for tree in trees for node in tree]
        )
        self.depths = np.array(depths)
        self._cues = np.array(cues)
        self._links = np.array(link_chars)
        super().__init__(
            np.array(parents) + sizes_to_offsets(self.sizes)[self.page], self.depths
        )
        self._tags = _encode_names(tags)
        self._classes = _encode_names(classes)
        self._chars = np.array([len(text) for text in self.texts])
        self.is_text = self._chars > 0
        self.kinds = np.where(self.is_text, 2, self._has_tag(*PARAGRAPH_TAGS))

    def features(self) -> np.ndarray:
        """Return a row of hashed feature slots per node. Each feature gets a separate weight for each node kind.

        Features cover the node's tag, attributes and text, and its position relative to the page's core region (see
        ``_cores``).
        """
        chars, link_chars, blocks = map(
            self.gathered, (self._chars, self._links, self.is_text)
        )
        link_density = np.digitize(
            link_chars / np.maximum(chars, 1), [0.01, 0.3, 0.6, 0.95]
        )
        size = _bucketize(chars)
        block_size = _bucketize(chars / np.maximum(blocks, 1))
        ends_sentence = np.array(
            [text.endswith((".", "!", "?", "。")) for text in self.texts]
        )
        is_headline = self._headlines()
        has_headline = self.gathered(is_headline) > 0
        # Accumulate a penalty for boilerplate cues on the path from the root to each node, and flag paths with an
        # article cue.
        penalty = self.inherited(
            (self._cues > _ARTICLE_CUE) * np.where(has_headline & (blocks > 3), 1, 3),
            np.add,
        )
        boilerplate_level = np.minimum(penalty, 3)
        has_article_cue = self.inherited(self._cues & _ARTICLE_CUE, np.maximum)
        # An element with a single block is only a wrapper, so assign the block to the enclosing region.
        container = self.nearest(self.kinds == 0)
        region = self.nearest(
            (self.kinds == 0) & ((blocks > 1) | self._has_tag("article", "main"))
        )
        text_scores = (self._chars - self._links) * 4.0 ** (
            has_article_cue - 2 * penalty
        )
        core = self._cores(region, has_headline, text_scores)

        # For nodes off the root-to-core path, find the lowest common ancestor (LCA) with the core, and the LCA's child
        # that leads to the node (its branch).
        node_ids = np.arange(len(core))
        contains_core = self.gathered(core == node_ids) > 0
        lca = self.nearest(contains_core)
        branch = self.nearest(~contains_core & contains_core[self.parents])
        # 0 for the core and its ancestors, 1 inside it; higher values encode LCA height and before/after the core.
        position = np.where(
            contains_core,
            0,
            2 * np.minimum(self.depths[core] - self.depths[lca], 4) + (node_ids > core),
        )
        coarse_position = np.minimum(position, 2 + position % 2)
        branch_cues = self.inherited(
            np.where(contains_core, 0, self._cues), np.bitwise_or
        )
        # Encode whether the node is in no article element, the core's or another, and whether the core is in one.
        article = self.nearest(self._has_tag("article") & ~self.is_text)
        article_context = (self.depths[article] > 0) * (
            2 - contains_core[article]
        ) + 3 * (self.depths[article[core]] > 0)
        node_attrs = self._tags, self._classes, self.depths
        matches_core = np.all(
            [values[region] == values[core] for values in node_attrs], axis=0
        )
        # Whether the node is in the smallest element containing the core and a headline, and if it follows a headline.
        story = self.nearest(has_headline)[core]
        in_story = has_headline[story] * (1 + (self.depths[lca] >= self.depths[story]))
        headline_counts = np.cumsum(is_headline & (penalty < 3))
        after_headline = (
            headline_counts > headline_counts[self.roots][self.page]
        ) | has_headline
        # Count the containers with the same template as the node's, and compute their share of the core's text score.
        # Outside the core, the share only applies to containers with a class, since the rest are indistinguishable.
        template = self._templates()[container]
        template_count = np.minimum(
            np.bincount(template, container == node_ids)[template], 3
        )
        core_scores = text_scores * (region == core)
        share = (
            np.bincount(template, core_scores)[template]
            / np.bincount(self.page, core_scores).clip(1e-9)[self.page]
        )
        share_bucket = np.digitize(share, [0.001, 0.25, 0.6]) * (
            (region == core) | (self._classes[container] > 0)
        )

        feature_crosses = [
            (self._tags,),
            (self._tags, coarse_position),
            (self._tags, article_context),
            (self._tags[self.parents[self.parents]], coarse_position),
            (boilerplate_level, has_article_cue),
            (boilerplate_level, coarse_position),
            (boilerplate_level, self._tags),
            (self._cues > _ARTICLE_CUE, has_headline),
            (position, in_story, after_headline),
            (position, has_headline[branch], self._has_tag("", "html", "body")[lca]),
            (position, matches_core, self._classes[core] > 0),
            (coarse_position, article_context, boilerplate_level, has_headline[branch]),
            (
                coarse_position,
                has_article_cue[lca],
                boilerplate_level,
                has_headline[core],
            ),
            (coarse_position, link_density, link_density[branch]),
            (coarse_position, link_density[region], region == core),
            (
                coarse_position,
                self._classes[region] > 0,
                region == core,
                block_size[region],
            ),
            (coarse_position, size),
            (coarse_position, boilerplate_level, boilerplate_level[core]),
            (
                coarse_position,
                boilerplate_level,
                boilerplate_level[core],
                has_headline[core],
                region == core,
            ),
            (coarse_position, share_bucket, template_count, container == region),
            (
                coarse_position,
                share_bucket,
                self._classes[container] > 0,
                boilerplate_level,
            ),
            (position, template_count, container == region, has_headline[branch]),
            (
                coarse_position,
                container == region,
                share_bucket,
                self._has_tag("", "html", "body")[region],
                after_headline,
            ),
            (
                chars == chars[self.roots][self.page],
                boilerplate_level,
                link_density > 2,
            ),
            (link_density, block_size),
            (ends_sentence, block_size),
            *[(self._cues >> bit & 1, contains_core) for bit in range(len(CUES))],
            *[
                (branch_cues >> bit & 1, has_headline[branch])
                for bit in range(len(CUES))
            ],
        ]
        return np.column_stack(
            [
                _hash_to_feature_slots(index, self.kinds, *values)
                for index, values in enumerate(feature_crosses)
            ]
        )

    def _has_tag(self, *tags: str) -> np.ndarray:
        return np.isin(self._tags, _encode_names(tags))

    def _headlines(self) -> np.ndarray:
        """Flag candidate title blocks: every ``h1``, or the first non-boilerplate ``h2`` on a page without one.

        Headings that are mostly link text, such as site names, are excluded.
        """
        is_plain_text = self.is_text & (2 * self._links <= self._chars)
        is_headline = is_plain_text & self._has_tag("h1")
        is_boilerplate = (
            self.inherited(self._cues & ~(_ARTICLE_CUE | _HEADER_CUE), np.bitwise_or)
            > 0
        )
        is_untitled = np.bincount(self.page, is_headline)[self.page] == 0
        fallback_ids = np.flatnonzero(
            is_plain_text & self._has_tag("h2") & is_untitled & ~is_boilerplate
        )
        is_headline[
            fallback_ids[np.unique(self.page[fallback_ids], return_index=True)[1]]
        ] = True
        return is_headline

    def _templates(self) -> np.ndarray:
        """Return template ids, shared by nodes of a page that have the same path of tags and classes from the root."""
        page, depths, tags, classes = np.array(
            [self.page, self.depths, self._tags, self._classes], np.uint64
        )
        node_hashes = splitmix64(
            splitmix64(page << 32 | depths) ^ (tags << 32 | classes)
        )
        return np.unique(self.inherited(node_hashes, np.add), return_inverse=True)[1]

    def _cores(
        self, region: np.ndarray, has_headline: np.ndarray, text_scores: np.ndarray
    ) -> np.ndarray:
        """Return the core of each node's page: the region with the highest text score, excluding nested regions.

        The core is the reference point for positional features. Regions closer to a headline are weighted higher.
        """
        region_scores = np.bincount(region, text_scores, len(region))
        ancestor = self.nearest(has_headline)
        proximity = np.where(
            has_headline[ancestor],
            np.maximum(3 - (self.depths - self.depths[ancestor]), 0),
            0,
        )
        scores = region_scores * 4.0**proximity
        return np.lexsort((-scores, self.page))[sizes_to_offsets(self.sizes)[:-1]][
            self.page
        ]


def _encode_names(names: Sequence[str]) -> np.ndarray:
    codes = {name: zlib.crc32(name.encode(errors="replace")) for name in set(names)}
    return np.array([codes[name] for name in names])


def _bucketize(values: np.ndarray) -> np.ndarray:
    return np.digitize(values, [1, 12, 30, 80, 200, 600])


def _hash_to_feature_slots(feature_index: int, *columns: np.ndarray) -> np.ndarray:
    hashes = np.full(len(columns[0]), feature_index + 1, np.uint64)
    for values in columns:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + values.astype(np.uint64)
    return (splitmix64(hashes) & (FEATURE_SLOTS - 1)).astype(np.int16)
