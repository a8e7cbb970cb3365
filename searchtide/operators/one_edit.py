"""Find strings at edit distance one without pairwise comparison.

An edit inserts, deletes or substitutes one code point. A *gap pattern* is a string with a gap at
one position, formed by removing either the code point there or nothing. Two distinct strings are
one edit apart if and only if they share a gap pattern, so neighbours can be found by grouping.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges (`node`, `neighbour`) between strings that are one edit apart.

    `texts` holds distinct short strings as (`node`, `text`). All strings sharing a pattern are
    neighbours, but each is linked only to the smallest node among them. This preserves connectivity
    with no more edges than patterns. Window sizes are bounded because at most one string per code
    point and position produces the same deletion variant (`rest`).
    """
    variants = texts.selectExpr(
        "*", "explode(sequence(0, length(text))) AS gap"
    ).selectExpr(
        "node",
        "if(gap < length(text), gap, NULL) AS gap",
        f"{_remove_substring('text', 'gap', '1')} AS rest",
    )
    neighbours = variants.selectExpr(
        "node",
        "min(node) OVER (PARTITION BY rest ORDER BY gap RANGE CURRENT ROW) AS by_replacing",
        "min(if(gap IS NULL, node, NULL)) OVER (PARTITION BY rest ORDER BY gap) AS by_deleting",
    )
    edges = neighbours.selectExpr(
        "node", "explode(array(by_replacing, by_deleting)) AS neighbour"
    )
    return edges.filter("node != neighbour")


def find_min_neighbours(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the smallest candidate node within one edit of each of `texts`, as `neighbour`.

    Both inputs have the columns `node` and `text`. Strings must be non-empty but can be any length.
    Enumerating a long string's patterns would take quadratic space, so the edit is located in two
    steps. Strings are split into about sqrt(n) blocks, and a block is kept only if its prefix and
    suffix match those of a candidate's block. Patterns are then generated for those blocks only.
    """
    candidate_blocks = checkpoint(_split_into_blocks(candidates, excesses=[0]))
    contexts = candidate_blocks.select("context").distinct()
    query_blocks = lookup(
        _split_into_blocks(texts, excesses=[-1, 0, 1]),
        contexts,
        ["context"],
        "left_semi",
    )
    pattern_keys = ["context", "gap", "rest"]
    min_candidates = aggregate(
        _generate_edit_patterns(candidate_blocks),
        pattern_keys,
        {"neighbour": "min(node)"},
    )
    matches = _generate_edit_patterns(query_blocks).join(min_candidates, pattern_keys)
    return aggregate(matches, ["node"], {"neighbour": "min(neighbour)"})


def _split_into_blocks(texts: DataFrame, excesses: Sequence[int]) -> DataFrame:
    """Split each string into blocks aligned with a candidate's, once per length difference.

    Each of `excesses` is the string's length minus the candidate's, in code points. The block
    absorbs that difference. `context` is a hash of everything outside the block.
    """
    size_structs = ", ".join(
        f"struct({excess}, length(text) - ({excess}))" for excess in excesses
    )
    block_offsets = (
        texts.selectExpr("*", f"inline(array({size_structs})) AS (excess, size)")
        .filter("size > 0")
        .selectExpr("*", "CAST(ceil(sqrt(size)) AS int) AS width")
        .selectExpr("*", "explode(sequence(0, size - 1, width)) AS start")
    )
    block_length = "least(width, size - start) + excess"
    context_expr = f"concat_ws(':', size, start, {_remove_substring('text', 'start', block_length)})"
    return block_offsets.selectExpr(
        "node",
        f"unhex(sha2({context_expr}, 256)) AS context",
        f"substring(text, start + 1, {block_length}) AS block",
    )


def _generate_edit_patterns(blocks: DataFrame) -> DataFrame:
    gaps = blocks.selectExpr("*", "explode(array(0, 1)) AS removed").selectExpr(
        "*", "explode(sequence(0, greatest(length(block) - removed, 0))) AS gap"
    )
    return gaps.selectExpr(
        "node",
        "context",
        "gap",
        f"{_remove_substring('block', 'gap', 'removed')} AS rest",
    )


def _remove_substring(text: str, start: str, length: str) -> str:
    """Return SQL that removes `length` code points from `text` at the zero-based offset `start`."""
    return f"concat(left({text}, {start}), substring({text}, {start} + {length} + 1))"
