"""Fuzzy-match strings at an edit distance of one, using only equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize
from tillhouse.tuning import spread

_DEFAULT_BLOCK_SIZE = 16

_CHARACTER_POSITIONS = "IF(piece = '', NULL, sequence(0, length(piece) - 1))"
_GAP_POSITIONS = "sequence(0, length(piece))"


def join_one_edit_apart(
    left_df: DataFrame,
    right_df: DataFrame,
    left_col: str,
    right_col: str,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows whose strings differ by exactly one inserted, deleted or substituted code point.

    The columns in ``join_keys`` must match exactly. Each side is scanned several times and should be
    materialized.

    Matching strings share the prefix before the edit and the suffix after it. This is checked first
    per block, which prunes most strings on both sides, and then per position in each remaining block.
    Strings that share a position's key are within one edit of each other, so the join avoids
    generating false candidate pairs, however similar the strings are.
    """
    left_df = left_df.selectExpr(
        "*", f"xxhash64({', '.join([*join_keys, left_col])}) AS _left"
    )
    right_df = right_df.selectExpr(
        "*", f"xxhash64({', '.join([*join_keys, right_col])}) AS _right"
    )

    block_dfs = [
        _split_into_blocks(left_df, "_left", left_col, join_keys, length_diff)
        for length_diff in (-1, 0, 1)
    ]
    block_dfs.append(_split_into_blocks(right_df, "_right", right_col, join_keys, 0))
    contexts_df = materialize(_find_shared_contexts(*block_dfs))
    shorter_df, same_length_df, longer_df, right_blocks_df = (
        lookup(df, contexts_df, "around", "left_semi") for df in block_dfs
    )

    prefix_and_suffix = "left(piece, i), substr(piece, i + 2)"
    left_keys_df = (
        _keys(same_length_df, _CHARACTER_POSITIONS, prefix_and_suffix)
        .union(
            _keys(shorter_df, _GAP_POSITIONS, "left(piece, i), substr(piece, i + 1)")
        )
        .union(_keys(longer_df, _CHARACTER_POSITIONS, f"concat({prefix_and_suffix})"))
    )
    right_keys_df = _keys(
        right_blocks_df, _CHARACTER_POSITIONS, prefix_and_suffix
    ).union(_keys(right_blocks_df, "array(0)", "piece"))

    # Force a sort-merge join: size estimates ignore the many keys per string, so Spark might otherwise broadcast.
    matches_df = left_keys_df.hint("merge").join(right_keys_df.drop("_at"), "_key")
    candidates_df = materialize(
        matches_df.groupBy("_left", "_right").agg(F.min("_at").alias("_at"))
    )
    pairs_df = candidates_df.join(left_df, "_left").join(
        right_df, ["_right", *join_keys]
    )
    return pairs_df.where(_differ_only_at(left_col, right_col, "_at")).drop(
        "_left", "_right", "_at"
    )


def _find_shared_contexts(
    shorter_df: DataFrame,
    same_length_df: DataFrame,
    longer_df: DataFrame,
    right_blocks_df: DataFrame,
) -> DataFrame:
    """Return the context hashes (``around``) shared by a right string and a different left string.

    A string present on both sides shares every context with itself, so self-matches are excluded.
    Strings of different lengths cannot be equal, so shorter and longer strings use a placeholder ID.
    """
    contexts_df = (
        shorter_df.union(longer_df)
        .selectExpr("around", "true AS is_left", "0L AS text")
        .union(same_length_df.selectExpr("around", "true", "_left"))
        .union(right_blocks_df.selectExpr("around", "false", "_right"))
    )
    is_shared = expr(
        "min(is_left) < max(is_left) AND min(text) < max(text) AS is_shared"
    )
    return (
        spread(contexts_df, "around")
        .groupBy("around")
        .agg(is_shared)
        .where("is_shared")
        .select("around")
    )


def _differ_only_at(a: str, b: str, pos: str) -> str:
    """Return a SQL predicate that checks whether ``a`` and ``b`` differ by a single edit at ``pos``.

    This excludes equal strings and hash collisions. Spark's ``levenshtein`` is avoided because it is
    quadratic even with a threshold.
    """
    suffix_len = f"greatest(length({a}), length({b})) - {pos} - 1"
    same_context = f"left({a}, {pos}) = left({b}, {pos}) AND right({a}, {suffix_len}) = right({b}, {suffix_len})"
    return f"{a} <> {b} AND abs(length({a}) - length({b})) <= 1 AND {same_context}"


def _split_into_blocks(
    rows: DataFrame, id_col: str, text: str, join_keys: Sequence[str], length_diff: int
) -> DataFrame:
    """Split each string into blocks, returning the substring (``piece``) and a hash of its context (``around``).

    Blocks align with those of a right string. The input string is ``length_diff`` characters longer,
    with the whole difference inside the block. Block size grows with the square root of the length,
    which keeps the cost for very long strings well below quadratic. Short strings are split in half,
    since a single block would have no context to distinguish them.
    """
    right_length = f"(length({text}) - {length_diff})"
    block_size = f"int(least({right_length} DIV 2 + 1, sqrt(greatest({right_length}, {_DEFAULT_BLOCK_SIZE**2}))))"
    sized_df = rows.selectExpr(id_col, *join_keys, text, f"{block_size} AS size")
    blocks_df = sized_df.selectExpr(
        "*", f"explode(sequence(0, length({text}), size)) AS start"
    )
    context = ", ".join(
        [
            *join_keys,
            right_length,
            f"left({text}, start)",
            f"substr({text}, start + size + {length_diff} + 1)",
        ]
    )
    block_text = f"substr({text}, start + 1, size + {length_diff})"
    return blocks_df.selectExpr(
        id_col, "start", f"xxhash64({context}) AS around", f"{block_text} AS piece"
    )


def _keys(pieces: DataFrame, places: str, remainder: str) -> DataFrame:
    """Generate one join key per position ``i`` by hashing the block's context and its ``remainder``."""
    positions_df = pieces.selectExpr("*", f"explode({places}) AS i")
    return positions_df.selectExpr(
        pieces.columns[0], "start + i AS _at", f"xxhash64(around, {remainder}) AS _key"
    )
