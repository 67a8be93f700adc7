import random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.chaining import (
    MARGIN_WORDS,
    Anchor,
    align,
    score_chains,
    check_extendable,
)
from ordermill.llm.clues import find_shared_context_keys
from ordermill.llm.holders import SeedBlocks
from ordermill.llm.partners import match_earliest_sources
from ordermill.llm.passages import find_passages, remove_passages
from ordermill.llm.seeds import SeedConfig, seeded_documents
from ordermill.sources import scratch
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    tokenize_lowercase,
    build_edge_case_documents,
    generate_text,
    count_rows_by,
)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for left_word in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[i] + (left_word != right_word),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return costs[-1]


def build_filler_text(prefix, length):
    return " ".join(f"{prefix}-{i}" for i in range(length))


def replace_words(text, positions, prefix):
    return " ".join(
        f"{prefix}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def find_best_span(words, source):
    """Brute-force the highest-scoring span of two equal-length texts with 8 consecutive matches, or return None."""
    mask = "".join(
        "01"[word == source_word]
        for word, source_word in zip(words, source, strict=True)
    )
    spans = [
        (start, end)
        for end in range(len(mask) + 1)
        for start in range(end)
        if "1" * 8 in mask[start:end]
    ]
    return max(
        spans,
        key=lambda span: (
            mask.count("1", *span) - 2 * mask.count("0", *span),
            span[0] - span[1],
        ),
        default=None,
    )


def test_chain_scores_match_brute_force():
    rng = random.Random(14)
    anchors = sorted(
        Anchor(rng.randrange(300), rng.randrange(300), rng.randint(1, 20))
        for _ in range(200)
    )
    expected = []
    for anchor in anchors:
        gains = [
            score
            - (
                anchor.start
                - predecessor.end
                + anchor.source_start
                - predecessor.source_end
            )
            / 4
            for predecessor, score in zip(anchors, expected)
            if predecessor.end <= anchor.start
            and predecessor.source_end <= anchor.source_start
        ]
        expected.append(anchor.length + max([0, *gains]))
    assert score_chains(anchors)[0] == pytest.approx(expected)


def test_finds_and_removes_verbatim_passages_at_exact_offsets(spark, small_tasks):
    first = generate_text(1, 50)
    second = generate_text(2, 80)
    quotations = [
        " ".join(first.split()[start : start + 25]) for start in range(0, 30, 5)
    ]
    rows = [
        (
            n,
            f"{build_filler_text(n, 20)} {quotation} {build_filler_text(-n - 1, 20)}",
            "s",
        )
        for n, quotation in enumerate(quotations)
    ]
    rows += [
        (10, f"{build_filler_text(10, 7)} {first} between {second}", "s"),
        (11, f" {second.upper()}\nown\twords {first}", "s"),
    ]
    rows += [
        (n, f"{build_filler_text(n, n)} {first} end{n}", "s") for n in range(12, 40)
    ]
    rows += [
        (50, f"{generate_text(3, 60)} twice {generate_text(3, 60)}", "s"),
        (51, None, "s"),
    ]
    docs = documents(spark, rows)
    passages = find_passages(docs)

    actual = count_rows_by(
        passages,
        "doc_id",
        "start",
        "end",
        "source_doc_id",
        "source_start",
        "source_end",
        "edits",
    )
    expected = [(11, 0, 80, 10, 58, 138, 0), (11, 82, 132, 10, 7, 57, 0)]
    expected += [(n, n, n + 50, 10, 7, 57, 0) for n in range(12, 40)]
    assert actual == dict.fromkeys(expected, 1)
    shortened_texts = {11: " own\twords "} | {
        n: f"{build_filler_text(n, n)} end{n}" for n in range(12, 40)
    }
    cleaned_df = remove_passages(docs, passages)
    assert cleaned_df.columns == docs.columns
    assert (
        dict(cleaned_df.select("doc_id", "text").collect())
        == {doc_id: text for doc_id, text, _ in rows} | shortened_texts
    )


def test_edited_passages_are_chained_and_aligned(spark):
    rows = [
        (
            n,
            f"{build_filler_text(n, 30)} {generate_text(n, 200)} {build_filler_text(-n, 30)}",
            "s",
        )
        for n in range(1, 21)
    ]
    rows += [
        (
            100 + n,
            f"{build_filler_text(100 + n, 15)} {apply_random_edits(generate_text(n, 200), n, 8)}",
            "s",
        )
        for n in range(1, 21)
    ]
    words_by_doc = {doc_id: tokenize_lowercase(text) for doc_id, text, _ in rows}
    passages = find_passages(documents(spark, rows)).collect()
    assert sorted((passage.doc_id, passage.source_doc_id) for passage in passages) == [
        (100 + n, n) for n in range(1, 21)
    ]
    for passage in passages:
        passage_words = words_by_doc[passage.doc_id][passage.start : passage.end]
        source_words = words_by_doc[passage.source_doc_id][
            passage.source_start : passage.source_end
        ]
        assert len(passage_words) >= 185
        assert passage.edits == edit_distance(passage_words, source_words) <= 8


def test_short_edited_passages_cover_highest_scoring_span(spark):
    # The texts and edits are synthetic.
    rng, rows, expected = random.Random(6), [], set()
    for n in range(240):
        length, num_edits = rng.randint(50, 80), rng.randint(3, 6)
        evenly_spaced_positions = [
            length * (edit + 1) // (num_edits + 1) for edit in range(num_edits)
        ]
        source = build_filler_text(n, length)
        text = replace_words(
            source,
            evenly_spaced_positions if n % 2 else rng.sample(range(length), num_edits),
            n,
        )
        rows += [(n, source, "s"), (1000 + n, text, "s")]
        start, end = find_best_span(text.split(), source.split()) or (0, 0)
        if end - start >= 40:
            expected.add((1000 + n, start, end, n))
    words_by_doc = {doc_id: text.split() for doc_id, text, _ in rows}
    passages = {
        passage.doc_id: passage
        for passage in find_passages(documents(spark, rows)).collect()
    }
    assert len(expected) > 200
    assert not {doc_id for doc_id, *_ in expected} - passages.keys()
    for doc_id, start, end, source_doc_id in expected:
        passage = passages[doc_id]
        assert (
            passage.source_doc_id == source_doc_id
            and passage.start <= start
            and passage.end >= end
        )
        source_words = words_by_doc[source_doc_id][
            passage.source_start : passage.source_end
        ]
        assert passage.edits == edit_distance(
            words_by_doc[doc_id][passage.start : passage.end], source_words
        )


def test_finds_verbatim_passages_of_minimum_length(spark):
    rows = [
        (n + id_offset, f"own{n + id_offset} {build_filler_text(n, 40 - n % 2)}", "s")
        for n in range(20)
        for id_offset in (0, 100)
    ]
    actual = count_rows_by(
        find_passages(documents(spark, rows)), "doc_id", "start", "end", "source_doc_id"
    )
    assert actual == {(100 + n, 1, 41, n): 1 for n in range(0, 20, 2)}


@pytest.mark.parametrize("changed", [1, 8])
def test_finds_passage_whose_lines_occur_in_many_documents(spark, monkeypatch, changed):
    monkeypatch.setattr("ordermill.llm.passages._TILE_PLACES", 4)
    lines = build_filler_text("first", 30), build_filler_text("second", 30)
    rows = [
        (
            n,
            f"{build_filler_text(n, 20)} {lines[n % 2]} {build_filler_text(-n - 1, 20)}",
            "s",
        )
        for n in range(30)
        if n not in (10, 21)
    ]
    rows += [
        (n, f"{lines[0]} {build_filler_text(n, changed)} {lines[1]}", "s")
        for n in (10, 21)
    ]
    actual = count_rows_by(
        find_passages(documents(spark, rows)),
        "doc_id",
        "start",
        "end",
        "source_doc_id",
        "edits",
    )
    assert actual == {(21, 0, 60 + changed, 10, changed): 1}


def test_covers_every_seed_that_extends_to_a_passage_in_an_earlier_document(spark):
    rng = random.Random(8)
    lines = [generate_text(100 + n, 8 + 3 * n) for n in range(8)]
    texts = [
        " ".join(
            f"{line} {build_filler_text(n, rng.randrange(4))}"
            for line in rng.sample(lines, 4)
        )
        for n in range(80)
    ]
    occurrences_by_seed, expected = {}, set()
    for doc_id, words in enumerate(map(str.split, texts)):
        seeds = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        for start, seed in enumerate(seeds):
            for source, source_start in occurrences_by_seed.get(seed, ()):
                passage = next(align([Anchor(start, source_start, 8)], words, source))
                if (
                    min(
                        passage.end - passage.start,
                        passage.source_end - passage.source_start,
                    )
                    >= 40
                ):
                    expected |= {(doc_id, pos) for pos in range(start, start + 8)}
        for start, seed in enumerate(seeds):
            occurrences_by_seed.setdefault(seed, []).append((words, start))
    passages = find_passages(
        documents(spark, [(n, text, "s") for n, text in enumerate(texts)])
    ).collect()
    assert len(expected) > 1000
    assert not expected - {
        (passage.doc_id, pos)
        for passage in passages
        for pos in range(passage.start, passage.end)
    }


def test_merges_seeds_that_always_cooccur(spark):
    copied_text = build_filler_text("copied", 300)
    words = build_filler_text("half", 20).split()
    texts = [
        copied_text,
        f"own {copied_text}",
        " ".join(words),
        " ".join(words[:13]),
        " ".join(words[6:]),
    ]
    docs = documents(spark, [(n, text, "s") for n, text in enumerate(texts)])
    with seeded_documents(docs, SeedConfig()) as (_, seeds):
        seeds_by_doc = {
            row.doc_id: list(zip(row.start, row.length)) for row in seeds.collect()
        }
    assert (seeds_by_doc[0], seeds_by_doc[1]) == ([(0, 300)] * 2, [(1, 300)] * 2)
    assert seeds_by_doc[2] == [(start, 8) for start in range(13)]


def test_intermediate_row_counts_are_linear_in_near_duplicate_edits(spark, monkeypatch):
    # The texts and edits are synthetic.
    rng = random.Random(15)
    ids = [None, *range(14, -15, -1)]
    num_edits = 6
    rows = [
        (
            n,
            replace_words(
                build_filler_text("page", 3000),
                rng.sample(range(50, 2950), num_edits),
                n,
            ),
            "s",
        )
        for n in ids
    ]
    row_counts, original_write = [], scratch._through

    def write_and_count(*args):
        df = original_write(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(scratch, "_through", write_and_count)
    actual = count_rows_by(
        find_passages(documents(spark, rows)), "doc_id", "start", "end", "source_doc_id"
    )
    assert actual == {(n, 0, 3000, -14): 1 for n in ids[:-1]}
    assert max(row_counts) <= 5 * num_edits * len(ids)


def test_similar_documents_share_a_block_up_to_size_limit(spark, small_tasks):
    rows = [(n, [n // 5, *range(1000 + n, 1009 + n)]) for n in range(100)]
    rows += [(n, list(range(500, 510))) for n in range(100, 600)]
    blocks = dict(
        SeedBlocks.of(spark.createDataFrame(rows, "row long, seed array<long>"))
        .rows.drop("seed")
        .collect()
    )
    assert all(blocks[n] == blocks[n - n % 5] for n in range(100))
    assert np.bincount(list(blocks.values())).max() <= 200


def test_matches_tile_occurrences_to_their_sources_among_many_candidates():
    # The word hashes are synthetic. All texts contain the same seed, and each pair shares 59 of 60 words.
    word_hashes = np.random.default_rng(16).integers(
        1 << 32, size=(300, 2 * MARGIN_WORDS + 8), dtype=np.uint32
    )
    word_hashes[:, MARGIN_WORDS : MARGIN_WORDS + 8] = word_hashes[0, :8]
    word_hashes[150:, 100:160] = word_hashes[:150, 100:160]
    word_hashes[150:, 138] += 1
    occurrences = [
        {
            "row": n,
            "doc_id": n,
            "start": MARGIN_WORDS,
            "length": 8,
            "previous": n,
            "excerpt": excerpt.tobytes(),
        }
        for n, excerpt in enumerate(word_hashes)
    ]
    tile = pa.Table.from_pylist(
        [
            occurrence | {"asks": is_query}
            for occurrence in occurrences
            for is_query in (False, True)
        ]
    )
    actual = [
        tuple(match.values()) for match in match_earliest_sources(tile, 40).to_pylist()
    ]
    assert actual == [
        (150 + n, n, start, start, length)
        for n in range(150)
        for start, length in ((100, 38), (139, 21))
    ]


def generate_diverging_texts(count):
    """Yield synthetic pairs of 60 word hashes sharing the first 8, and whether they align past the exact match."""
    rng = random.Random(11)
    for _ in range(count):
        words = [rng.getrandbits(32) for _ in range(200)]
        edit_rate = rng.uniform(0.3, 0.7)
        source = words[:8]
        for word in words[8:]:
            random_word = rng.getrandbits(32)
            source += (
                rng.choice([[], [random_word], [random_word, word]])
                if rng.random() < edit_rate
                else [word]
            )
        yield words[:60], source[:60], next(
            align([Anchor(0, 0, 8)], words[:60], source[:60])
        ).edits > 0


def test_array_and_list_implementations_agree_on_long_extensions(monkeypatch):
    # The texts are synthetic. A small vocabulary produces many competing alignments.
    rng, pairs = random.Random(13), []
    for vocab_size in [2, 3, 5, 1000] * 10:
        words = rng.choices(range(vocab_size), k=rng.randint(200, 500))
        source = [
            word for word in words[8:] for _ in range(rng.choice([0, 2, *[1] * 10]))
        ]
        pairs.append((words, words[:8] + source[: rng.randint(150, 500)]))
    passages = [next(align([Anchor(0, 0, 8)], *pair)) for pair in pairs]
    assert sum(passage.edits > 25 for passage in passages) > 10
    monkeypatch.setattr("ordermill.llm.chaining._ARRAYS_FROM", 1000)
    assert passages == [next(align([Anchor(0, 0, 8)], *pair)) for pair in pairs]


def test_extension_prefilter_has_no_false_negatives():
    words, sources, is_extendable = map(np.array, zip(*generate_diverging_texts(3000)))
    assert is_extendable.sum() > 500
    assert check_extendable(words, sources, 8)[1][is_extendable].all()
    assert not check_extendable(words, np.roll(sources, 1, axis=0), 8)[1].any()


@pytest.mark.parametrize("direction", [-1, 1])
def test_context_keys_link_extendable_pairs_but_not_seed_only_matches(spark, direction):
    pairs = list(generate_diverging_texts(1500))
    rng = random.Random(12)
    texts = [(seed, words) for seed, pair in enumerate(pairs) for words in pair[:2]]
    texts += [
        (len(pairs), [*range(8), *(rng.getrandbits(32) for _ in range(52))])
        for _ in range(3000)
    ]
    rows = [
        (
            row_id,
            row_id,
            seed << 40,
            0 if direction > 0 else 52,
            8,
            True,
            np.array(words[::direction], np.uint32).tobytes(),
        )
        for row_id, (seed, words) in enumerate(texts)
    ]
    schema = "row long, rank long, seed long, start int, length int, is_open boolean, excerpt binary"
    keys_by_row = {}
    for record in find_shared_context_keys(
        spark.createDataFrame(rows, schema), 8, direction
    ).collect():
        keys_by_row.setdefault(record.row, set()).add(record.clue)
    assert all(
        keys_by_row[2 * n] & keys_by_row[2 * n + 1]
        for n, (*_, is_extendable) in enumerate(pairs)
        if is_extendable
    )
    assert max(keys_by_row) < 2 * len(pairs)


def test_repeated_word_run_is_covered_by_few_passages(spark):
    passages = find_passages(
        documents(spark, [(1, "la " * 45, "s"), (2, "la " * 403, "s")])
    ).collect()
    assert {
        pos for passage in passages for pos in range(passage.start, passage.end)
    } == set(range(403))
    assert len(passages) <= 11


def test_handles_edge_case_documents(spark):
    rows = build_edge_case_documents(30_000) + [
        (1, "la " * 500, None),
        (2, "la " * 500, None),
    ]
    assert count_rows_by(
        find_passages(documents(spark, rows)), "doc_id", "start", "end", "source_doc_id"
    ).keys() >= {
        (None, 0, 60, 903),
        (904, 0, 70, 904),
        (2**62, 0, 30_000, 907),
    }
