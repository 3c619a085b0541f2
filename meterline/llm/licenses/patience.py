"""Patience alignment of two word sequences.

A word that occurs exactly once in each sequence is almost certainly a true match. The longest
increasing subsequence of these position pairs anchors the alignment. Many more words are unique
within the gap between two anchors, so each gap is aligned the same way until no matches remain.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return index pairs of matching words in ``text`` and ``template``, increasing in both."""
    matches: list[Pair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        before, after = gaps.pop()
        text_span, template_span = (
            range(low + 1, high) for low, high in zip(before, after)
        )
        if anchors := _find_anchors(text, text_span, template, template_span):
            matches += anchors
            gaps += pairwise([before, *anchors, after])
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    reversed_pairs, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def _find_anchors(
    text: Sequence[str], text_span: range, template: Sequence[str], template_span: range
) -> list[Pair]:
    """Anchor on words unique in both spans, falling back to a matching first or last word."""
    if not text_span or not template_span:
        return []
    text_index = _unique_word_positions(text, text_span)
    template_index = _unique_word_positions(template, template_span)
    shared = [
        (pos, template_index[word])
        for word, pos in text_index.items()
        if word in template_index
    ]
    edges = [
        (text_span[i], template_span[i])
        for i in (0, -1)
        if text[text_span[i]] == template[template_span[i]]
    ]
    return longest_increasing_subsequence(shared) or edges[:1]


def _unique_word_positions(words: Sequence[str], span: range) -> dict[str, int]:
    seen: dict[str, int] = {}
    for pos in span:
        seen[words[pos]] = -1 if words[pos] in seen else pos
    return {word: pos for word, pos in seen.items() if pos >= 0}
