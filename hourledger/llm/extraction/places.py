"""Numeric page layout features for each block, used by the classifier alongside word counts.

A *group* is an article, or any element with multiple blocks. The *body* is the group with the most
prose, and the *bulk* is the main content region: the body extended to include its headline. A
block's *part* is its largest enclosing element that does not contain the body. Class names and ids
only count within a part, since wrappers around the body can have arbitrary names.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa

from hourledger.llm.arrays import sliced
from hourledger.llm.extraction.blocks import TEXT_TAGS, Block, Element, flatten

# Prose weights for body detection: after a headline, in boilerplate, and in an ambiguous element.
_HEADED, _NAMED, _HINTED = 6, 0.2, 0.5
# A heading and adjacent text of at most this many words may just be the site name and tagline.
_TAGLINE_WORDS = 20
_SHORT_WORDS = 8
_RECORD_BLOCKS = 4
_CELL_TAGS = frozenset("dd li td".split())


class BlockFeatures(NamedTuple):
    """A block's ``text`` and numeric features.

    ``markup`` is 0 for bare text, 1 in a paragraph, 2 in a list, quote or similar, 3 in a heading
    and 4 in the headline. A block is ``boxed`` if it is alone in a generic container such as a div,
    and ``like_prose`` if it has the same tag path as most words in the body. It is ``leading`` if
    it precedes the headline, and ``trailing`` if no prose-like block follows it. For a part with
    multiple blocks, ``part_words`` is its non-link word count and ``part_records`` is the
    percentage of its blocks that look like records: boxed blocks, or small groups that start with a
    short line, as comments and teasers do.
    """

    text: str
    words: int
    link_words: int
    markup: int
    has_copyright: int
    in_aside: int
    in_header: int
    named: int
    hinted: int
    in_bulk: int
    article_marks: int
    boxed: int
    like_prose: int
    leading: int
    trailing: int
    part_words: int
    part_records: int


COUNT_FIELDS = BlockFeatures._fields[1:]
BLOCKS_TYPE = (
    f"array<struct<text:string,{','.join(f'{name}:int' for name in COUNT_FIELDS)}>>"
)
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({"text": pa.string()} | dict.fromkeys(COUNT_FIELDS, pa.int32()))
)


def flatten_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the non-null ``html`` column with ``blocks``, the page's non-empty text blocks."""
    for batch in sliced(batches, "html"):
        blocks = pa.array(map(places_in, batch["html"].to_pylist()), _BLOCKS_ARROW_TYPE)
        yield batch.drop_columns(["html"]).append_column("blocks", blocks)


def places_in(html: str) -> list[BlockFeatures]:
    layout = _PageLayout(*flatten(html))
    return [
        layout.place(block_idx, block) for block_idx, block in enumerate(layout.blocks)
    ]


class _NestingContext(NamedTuple):
    """An element's innermost group, whether it is boxed within that group, and its prose weight."""

    group: Element
    boxed: bool = False
    worth: float = 1.0


class _PageLayout:
    def __init__(self, blocks: list[Block], elements: list[Element]):
        self.blocks = blocks
        self._nests = {elements[0]: _NestingContext(elements[0])}
        for element in elements[1:]:
            self._nests[element] = _child_context(self._nests[element.parent], element)

        self._body = self._find_body(elements[0])
        self._wrappers = set(_iter_self_and_ancestors(self._body))
        self._parts = dict.fromkeys(self._wrappers)
        for element in elements:
            if element not in self._wrappers:
                self._parts[element] = self._parts[element.parent] or element

        self._plain = _prefix_sums(block.plain_words for block in blocks)
        if (
            _sum_within_element(self._plain, self._body) <= _TAGLINE_WORDS
            and self._body.article < 2
        ):
            self._wrappers -= {self._body.named}

        words_by_structure = Counter({(None, False): 0})
        for block in blocks:
            context = self._nests[block.element]
            is_prose = not (block.element.heading or self._is_furniture(block))
            if is_prose and context.group is self._body:
                words_by_structure[
                    block.element.path, context.boxed
                ] += block.plain_words
        self._prose_path, self._is_prose_boxed = max(
            words_by_structure, key=words_by_structure.get
        )
        self._records = _prefix_sums(map(self._is_record, blocks))
        self._headline = self._find_headline()
        self._bulk = self._find_bulk()
        prose_indices = (
            i for i, b in enumerate(blocks[: self._bulk.end]) if self._is_like_prose(b)
        )
        self._last_prose = max(prose_indices, default=0)

    def place(self, block_idx: int, block: Block) -> BlockFeatures:
        element = block.element
        context = self._nests[block.element]
        part = self._parts[element.box]
        part_size = part.end - part.first if part else 1
        in_bulk = self._bulk.first <= block_idx < self._bulk.end
        return BlockFeatures(
            block.text,
            block.words,
            block.link_words,
            markup=_markup_level(element) + (block_idx == self._headline),
            has_copyright=int("©" in block.text),
            in_aside=int(element.aside),
            in_header=int(self._marks(element.header) and block_idx != self._headline),
            named=int(self._marks(element.named)),
            hinted=int(self._marks(element.hinted)),
            in_bulk=int(in_bulk),
            article_marks=element.article * in_bulk,
            boxed=int(context.boxed),
            like_prose=int(self._is_like_prose(block)),
            leading=int(block_idx < (self._headline or 0)),
            trailing=int(block_idx >= self._last_prose),
            part_words=_sum_within_element(self._plain, part) if part_size > 1 else 0,
            part_records=(
                100 * _sum_within_element(self._records, part) // part_size
                if part_size > 1
                else 0
            ),
        )

    def _find_body(self, root: Element) -> Element:
        groups_after_headings = [
            (heading.element.heading, self._nests[block.element].group)
            for heading_idx, heading in enumerate(self.blocks)
            if heading.element.heading and _may_be_headline(heading.element)
            for block in self.blocks[heading_idx + 1 : heading_idx + 3]
            if block.plain_words and self._nests[block.element].worth
        ]
        max_weight = max((weight for weight, _ in groups_after_headings), default=0)
        headline_groups = {
            group for weight, group in groups_after_headings if weight == max_weight
        }
        group_scores = Counter({root: 0})
        for block in self.blocks:
            context = self._nests[block.element]
            prose_weight = context.worth * (
                _HEADED if context.group in headline_groups else 1
            )
            group_scores[context.group] += (
                block.plain_words * prose_weight * (1 + block.element.article)
            )
        return max(group_scores, key=group_scores.get)

    def _find_headline(self) -> int | None:
        """Return the index of the highest-ranking heading before or within the body, if any.

        Ties go to the heading nearest the start of the body. If the body starts with a heading, the
        backward search stops at a menu, since a heading before that would be the site name.
        """
        body, candidates = self._body, {}
        for block_idx in reversed(range(body.end)):
            block = self.blocks[block_idx]
            element = self.blocks[block_idx].element
            if not block.plain_words and body.first in candidates:
                break
            is_eligible = _may_be_headline(element) or not self._marks(element.header)
            if element.heading and is_eligible and not self._is_furniture(block):
                candidates[block_idx] = element.heading, -abs(block_idx - body.first)
        return max(candidates, key=candidates.get, default=None)

    def _find_bulk(self) -> Element:
        """Return the body or its nearest ancestor that contains the headline.

        Without a headline, it must contain at least half of the non-link words outside boilerplate.
        An article element is never split.
        """
        cumulative_words = _prefix_sums(
            b.plain_words * (not self._is_furniture(b)) for b in self.blocks
        )
        for candidate in _iter_self_and_ancestors(self._body):
            if self._headline is None:
                is_wide_enough = (
                    2 * _sum_within_element(cumulative_words, candidate)
                    >= cumulative_words[-1]
                )
            else:
                is_wide_enough = candidate.first <= self._headline
            if is_wide_enough and not (
                candidate.parent and candidate.parent.article > 1
            ):
                break
        return candidate

    def _marks(self, element: Element | None) -> bool:
        return element is not None and element not in self._wrappers

    def _is_furniture(self, block: Block) -> bool:
        return block.element.aside or self._marks(block.element.named)

    def _is_record(self, block: Block) -> bool:
        group, boxed, _ = self._nests[block.element]
        first_block = self.blocks[min(group.first, len(self.blocks) - 1)]
        has_byline = (
            first_block.words <= _SHORT_WORDS and not first_block.element.heading
        )
        is_small = (
            group.end - group.first <= _RECORD_BLOCKS and group not in self._wrappers
        )
        return (has_byline and is_small) or (boxed and not self._is_prose_boxed)

    def _is_like_prose(self, block: Block) -> bool:
        return block.element.path == self._prose_path and not self._is_furniture(block)


def _child_context(
    parent_context: _NestingContext, element: Element
) -> _NestingContext:
    prose_weight = (
        parent_context.worth
        * (_NAMED if element.named is element else 1)
        * (not element.aside)
    )
    prose_weight *= _HINTED if element.hinted is element else 1
    is_container = element.box is element and element.tag not in TEXT_TAGS
    has_multiple_blocks = element.end - element.first > 1
    if element.tag == "article" or (
        has_multiple_blocks and (is_container or element.tag in _CELL_TAGS)
    ):
        return _NestingContext(element, False, prose_weight)
    is_box = is_container and parent_context.group.end - parent_context.group.first > 1
    return _NestingContext(
        parent_context.group, parent_context.boxed or is_box, prose_weight
    )


def _markup_level(element: Element) -> int:
    if element.heading:
        return 3
    return 1 if element.box.tag == "p" else 2 * (element.box.tag in TEXT_TAGS)


def _may_be_headline(element: Element) -> bool:
    """Check that a heading is not in an aside, or in the page header, where it is the site name."""
    return not element.aside and bool(element.article or not element.header)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _prefix_sums(counts: Iterator[int]) -> list[int]:
    return list(accumulate(counts, initial=0))


def _sum_within_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.first]
