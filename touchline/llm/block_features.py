"""Extract text and markup features from the blocks of a web page."""

import math
from collections import Counter
from typing import NamedTuple

from touchline.llm.html_blocks import HEADINGS, Block, Element
from touchline.llm.page_regions import find_boilerplate, assign_block_regions

_PROSE_TAGS = HEADINGS.union("blockquote p pre".split())


class BlockFeatures(NamedTuple):
    """A block's feature values or their weights, excluding features from names in the markup."""

    constant: float
    log_length: float
    sentence_end: float
    prose_tag: float
    link_share: float
    in_fullest_box: float


def extract_block_features(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[BlockFeatures], list[str]]:
    """Return each block's features and region (`article`, `beside`, `furniture` or `plain`)."""
    boilerplate_mask = find_boilerplate(elements, blocks)
    containers = _find_outer_containers(elements, blocks)
    content_indices = [
        i for i, is_boilerplate in enumerate(boilerplate_mask) if not is_boilerplate
    ]
    prose_lengths = Counter()
    for i in content_indices:
        prose_lengths[containers[i]] += blocks[i].prose_length
    main_container = max(prose_lengths, key=prose_lengths.get, default=None)

    in_body = [containers[i] is main_container for i in content_indices]
    region_by_index = dict(
        zip(
            content_indices,
            assign_block_regions(
                elements, [blocks[i] for i in content_indices], in_body
            ),
        )
    )
    regions = [region_by_index.get(i, "furniture") for i in range(len(blocks))]
    features = [
        BlockFeatures(
            constant=1,
            log_length=math.log(len(block.text)),
            sentence_end=block.text[-1] in ".!?…。",
            prose_tag=block.element.box.tag in _PROSE_TAGS,
            link_share=block.link_share,
            in_fullest_box=container is main_container,
        )
        for block, container in zip(blocks, containers)
    ]
    return features, regions


def _find_outer_containers(
    elements: list[Element], blocks: list[Block]
) -> list[Element]:
    """Return the container enclosing each block's own container, skipping single-block wrappers."""
    block_counts = Counter(block.element.box for block in blocks)
    for element in reversed(elements):
        block_counts[element.parent] += block_counts[element]

    def find_outer_container(container: Element) -> Element:
        container = (container.parent or container).box
        while block_counts[container] == 1 and container.parent:
            container = container.parent.box
        return container

    return [find_outer_container(block.element.box) for block in blocks]
