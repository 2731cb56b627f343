import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col

from demandcast.llm import line_dedup
from demandcast.llm.line_dedup import remove_duplicate_lines
from demandcast.llm.set_join import Jaccard, Rarity
from tests.llm.corpora import (
    apply_random_edits,
    resolve_text_by_id,
    random_text,
    words_of,
)


def brute_force(rows, threshold):
    seen_sets, expected = [], []
    for doc_id, text in sorted(resolve_text_by_id(rows).items()):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if words := set(words_of(line)):
                if any(
                    len(words & seen) >= threshold * len(words | seen)
                    for seen in seen_sets
                ):
                    removed.append(line_no)
                seen_sets.append(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected.append(
            (
                doc_id,
                None if text is None else deduped_text,
                len(lines),
                len(removed),
                removed,
            )
        )
    return expected


@pytest.mark.parametrize(
    ("threshold", "crowd"), [("0.8", line_dedup.HOT_TOKEN_THRESHOLD), ("0.5", 3)]
)
def test_removed_lines_match_brute_force(table, request, threshold, crowd):
    if crowd < line_dedup.HOT_TOKEN_THRESHOLD:
        request.getfixturevalue("as_on_a_cluster")
    rng = random.Random(4)
    base_lines = [
        random_text(rng, size)
        for size in (1, 2, 4, 5, 9, 10, 18, 30, 60, 400)
        for _ in range(4)
    ]

    def make_line():
        words = apply_random_edits(
            rng, rng.choice(base_lines), rng.choice([0, 1, 1, 2, 4, 30])
        ).split()
        return " ".join(rng.sample(words, len(words))[rng.randrange(3) :])

    long_line = " ".join(f"w{n}" for n in range(4000))
    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 9))) for _ in range(90)
    ]
    texts += [
        None,
        "",
        "\n\n \n",
        "a b c d\na b c d e\na\tb c\r\nA B C D\n\n",
        "same\nsame\nsame",
    ]
    texts += [
        long_line,
        apply_random_edits(rng, long_line, 400),
        apply_random_edits(rng, long_line, 1500),
        "x\xa0y\nx y",
    ]
    rows = [*enumerate(texts, -2), (None, "same"), (5, texts[7]), (6, None)]
    result_df = remove_duplicate_lines(table(rows), float(threshold), crowd)
    assert sorted(result_df.collect()) == brute_force(rows, Fraction(threshold))


def test_line_variants_scale_linearly_without_python_udfs(table, monkeypatch, capsys):
    pair_counts = []
    original_verified = line_dedup._verified
    original_materialize = line_dedup.materialize

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(line_dedup, "_verified", verified_spy)
    monkeypatch.setattr(line_dedup, "materialize", explain_and_materialize)
    boilerplate = " ".join(f"w{n}" for n in range(20))
    result_df = remove_duplicate_lines(
        table((n, f"{boilerplate} page{n}") for n in range(1500))
    )
    assert [row.doc_id for row in result_df.collect() if row.text] == [0]
    assert sum(pair_counts) < 1500
    result_df.explain()
    plans = capsys.readouterr().out
    assert not any(
        node in plans for node in ("Python", "InArrow", "Pandas", "NestedLoop")
    )


def test_positional_filter_prunes_lines_sharing_only_late_prefix_tokens(
    table, monkeypatch
):
    pair_dfs, original_pairs = [], line_dedup._pairs

    def pairs_spy(*args, **kwargs):
        pair_dfs.append(original_pairs(*args, **kwargs))
        return pair_dfs[-1]

    monkeypatch.setattr(line_dedup, "_pairs", pairs_spy)
    boilerplate = " ".join(f"w{n}" for n in range(20))
    result_df = remove_duplicate_lines(
        table((n, f"{boilerplate} a{n} b{n} c{n}") for n in range(200))
    )
    assert [row.n_removed for row in result_df.collect()] == [0] * 200
    assert [len(df.collect()) for df in pair_dfs] == [0, 0, 0]


def test_prefix_self_join_reuses_shuffle_exchange(frame, as_on_a_cluster, capsys):
    prefix_df = frame(
        [(1, 0, 10, 0, 0, 2, 7), (2, 0, 8, 0, 0, 0, 7)],
        "doc_id long, line_no int, size int, low long, high long, position int, token long",
    )
    pairs_df = line_dedup._find_candidate_pairs(
        line_dedup.materialize(prefix_df), Jaccard.at_least(0.8)
    )
    assert [row[:6] for row in pairs_df.collect()] == [(2, 0, 8, 1, 0, 10)]
    pairs_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize("threshold", ["0.8", "1"])
def test_lines_at_threshold_match_regardless_of_size_order(table, threshold):
    texts = []
    for n_shared in (4, 8, 64, 72, 80, 88, 144, 160, 168):
        for n_first_only in (0, n_shared // 8, n_shared // 4):
            for n_excess in (0, 1):
                shared_words = [f"w{len(texts)}-{n}" for n in range(n_shared)]
                for n_unique in (n_first_only, n_shared // 4 - n_first_only + n_excess):
                    texts.append(
                        " ".join(
                            shared_words
                            + [f"x{len(texts)}-{n}" for n in range(n_unique)]
                        )
                    )
    rows = list(enumerate([*texts, " ".join(reversed(texts[-1].split()))]))
    result_df = remove_duplicate_lines(table(rows), float(threshold))
    assert sorted(result_df.collect()) == brute_force(rows, Fraction(threshold))


def test_rare_tokens_sort_first_without_copying_lookup_table_per_row(frame, capsys):
    tokens_df = frame(
        zip(["rare"] + ["usual"] * 10 + ["common"] * 5000), "token string"
    )
    ordered_df = Rarity.count(tokens_df, bits=6).rarest_first(
        tokens_df.distinct(), array("token")
    )
    assert [row.token for row in ordered_df.orderBy("keys").collect()] == [
        "rare",
        "usual",
        "common",
    ]
    ordered_df.explain()
    assert "AS table" not in capsys.readouterr().out


def test_splits_on_all_ascii_whitespace_without_empty_tokens(frame):
    lines_df = frame(
        zip(["a b", " a  b a ", "a\tb", "a\x0bb", "b\x0ca", "a b\r"]), "line string"
    )
    rarity = Rarity.count(frame(zip("abb"), "token string"), bits=2)
    sets_df = rarity.rarest_first(
        lines_df, line_dedup._split_tokens(col("line"))
    ).select("size", "keys")
    assert [(size, len(keys)) for size, keys in sets_df.distinct().collect()] == [
        (2, 2)
    ]


def test_frequency_levels_prune_only_tokens_that_cannot_exceed_limit(frame):
    counts = [1, 2, 3, 5, 6, 15, 16, 243, 244, 513]
    tokens_df = frame(
        [(f"w{n}", n) for n in counts for _ in range(n)], "token string, n int"
    )
    ordered_df = Rarity.count(tokens_df, bits=10).rarest_first(
        tokens_df.distinct(), array("token")
    )
    sets_df = ordered_df.select(
        "n", *Jaccard.at_least(0.8).summary(col("keys"), col("size"))
    )
    for limit, min_count in [(1, 2), (3, 2), (5, 6), (15, 16), (512, 244)]:
        filtered_df = sets_df.where(Rarity.may_exceed(col("prefix")[0], limit))
        assert sorted(row.n for row in filtered_df.collect()) == [
            n for n in counts if n >= min_count
        ]


def test_empty_input(table):
    assert remove_duplicate_lines(table([])).collect() == []
