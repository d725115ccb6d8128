import random
from collections import Counter
from itertools import combinations, product

import pytest

from tests.helpers import collect_row_counts
from tillhouse.operators import typos
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.typos import join_one_edit_apart


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def neighbours(spark, left, right):
    dfs = (
        spark.createDataFrame(zip(left), "a string"),
        spark.createDataFrame(zip(right), "b string"),
    )
    return collect_row_counts(join_one_edit_apart(*dfs, "a", "b").select("a", "b"))


def test_edit_distance_join_matches_brute_force(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé\U0001f6d2", repeat=length)
    ]
    assert neighbours(spark, texts, texts) == Counter(
        pair for pair in product(texts, texts) if one_edit_apart(*pair)
    )


def test_finds_typos_at_every_position_in_long_strings(spark):
    rng = random.Random(0)
    originals = [
        "".join(rng.choices("abc", k=length))
        for length in (15, 16, 17, 63, 64, 65, 128, 150, 288, 289)
    ]
    variants = {
        text[:i] + added + text[i + removed :]
        for text in originals
        for i in range(len(text) + 1)
        for added, removed in (("x", 0), ("x", 1), ("", 1), ("xx", 1))
    }
    assert neighbours(spark, variants, originals) == Counter(
        pair for pair in product(variants, originals) if one_edit_apart(*pair)
    )


def test_finds_typo_at_end_of_very_long_string(spark):
    text = "ab" * 100_000
    assert neighbours(spark, [text + "c"], [text + "d", "x" + text + "d"]) == Counter(
        [(text + "c", text + "d")]
    )


@pytest.mark.parametrize(("min_groups", "chunk_size"), [(3, 200), (3, 4), (1, 6)])
def test_frequent_pairs_match_brute_force(spark, min_groups, chunk_size):
    rng = random.Random(0)
    groups = [
        rng.sample(range(60), size)
        for size in [50, 40, 40, 25, 9, 9, *[4] * 40, *[2] * 40, *[1] * 10]
    ]
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in groups for item in items)
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    actual = find_frequent_pairs(
        spark.createDataFrame(rows + rows[:70], "group int, item int"),
        min_groups,
        chunk_size,
    )
    expected = (
        (a, b, n, item_counts[a], item_counts[b], len(groups))
        for (a, b), n in pair_counts.items()
        if n >= min_groups
    )
    assert collect_row_counts(actual) == Counter(expected)


def test_large_groups_avoid_pair_explosion(spark):
    """Enumerating all pairs in two groups of 100,000 items would produce ten billion rows."""
    memberships = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, id DIV 2)) AS group", "id AS item"
    )
    actual = find_frequent_pairs(memberships, 3).select("a", "b", "shared")
    assert collect_row_counts(actual) == Counter(
        (a, a + 1, 3) for a in range(0, 100_000, 2)
    )


def test_strings_with_only_self_matches_generate_no_per_character_keys(
    spark, monkeypatch
):
    captured_keys, make_keys = [], typos._keys
    monkeypatch.setattr(
        typos,
        "_keys",
        lambda *args: captured_keys.append(make_keys(*args)) or captured_keys[-1],
    )
    texts = [letter * 12 for letter in "abcdefgh"]
    assert not neighbours(spark, texts, texts)
    assert captured_keys and not any(keys.count() for keys in captured_keys)
